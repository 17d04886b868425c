"""Language model scoring with a probabilistic suffix tree.

Based on Ron, Singer and Tishby, "The power of amnesia" (1996). The model's states are
variable-length contexts. A frequent context is retained if its next-token distribution diverges
from that of its shorter suffix, and each token is predicted from the longest retained suffix of
the preceding words.

The tree grows with the corpus, so it is never loaded into a single process. Counts, divergence
tests and retained contexts stay distributed, and each chunk of text queries the shards for its
own n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.support.arrays import (
    CACHED_VALUES,
    to_signed_key,
    find,
    find_hashes,
    group_hashes,
    argsort_hashes,
    to_list_array,
    expand_runs,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    reuse_freed_memory,
    run_start_mask,
    run_sums,
    runs_from_mask,
    find_runs,
    mix64,
    sort_hashes,
    radix_argsort,
)
from staycast.llm.support.cells import (
    Hashes,
    ShuffleBatch,
    pack,
    unpack_cells,
    exchange_cells,
    emit_cells,
    emit_cogrouped_cells,
    assign_shards,
    unpack,
)
from staycast.llm.support.frames import (
    join_results,
    first_serial,
    row_key,
    materialize,
    materialize_and_aggregate,
    text_or_empty,
)
from staycast.llm.support.words import NOT_SPACE, chunk_slices, split_words
from staycast.session import get_parallelism
from staycast.sources.folders import Folder

BEGIN, END = 0, 1
CHUNK_BYTES = 6 * 2**20
TOKENS_PER_SHARD = 1_500_000
# The largest shuffles run in rounds, split by word or by chunk, to limit peak disk usage.
TURNS = 3
PSEUDO_COUNT = 0.1
DISCOUNT = 0.85
CONCENTRATION = 5.0


def score_with_suffix_tree(
    docs: DataFrame,
    training: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_context: int = 3,
    min_count: int = 3,
    min_divergence: float = 0.02,
) -> DataFrame:
    """Train on the rows where ``training`` is true (all rows by default) and score every row.

    Each text is split on ASCII whitespace, with A to Z lowercased and one end token appended. Adds
    the columns ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under the root state alone) and ``score`` (log10 probability
    under the tree). The root uses additive smoothing of 0.1 over the vocabulary plus one unknown
    word. Other states discount their counts and interpolate with the root distribution.

    A context has at most ``max_context`` words. It is tested on the words that follow it at least
    ``min_count`` times, regardless of corpus size. Words and n-grams are identified by 63-bit
    hashes. A null or empty text has only the end token. With no training rows, all scores are 0.
    Duplicate rows each count toward training and get the same score. Input columns that share a
    name with an output column are overwritten, and empty input produces empty output.
    """
    spark = docs.sparkSession
    key = row_key(id_col, text_col)
    is_training = (
        F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    )
    texts = docs.select(
        key.alias("row"),
        is_training.alias("learns"),
        text_or_empty(text_col).alias("text"),
    )
    row_type = texts.schema["row"].dataType.simpleString()
    schema = (
        f"target long, cell binary, rows array<{row_type}>, n_all long, n_train long"
    )
    token_totals = F.array(
        *(F.coalesce(F.sum(name), F.lit(0)) for name in ("n_all", "n_train"))
    )
    with Folder.temporary(spark, "suffix-tree") as work_dir:
        with Folder.temporary(spark, "tokens") as tokens_dir:
            corpus = texts.mapInArrow(_tokenize, schema)
            corpus, (n_all, n_train) = materialize_and_aggregate(
                corpus, token_totals, tokens_dir
            )
            tokens = corpus.select("target", "cell")
            n_shards = max(get_parallelism(spark), math.ceil(n_all / TOKENS_PER_SHARD))
            with Folder.temporary(spark, "sequences") as counts_dir:
                levels = []
                for length in range(1, max_context + 2):
                    cells = _count_sequences(
                        tokens, length, length <= max_context, min_count, n_shards
                    )
                    levels.append(materialize(cells, counts_dir))
                counts = [cells.filter("target > 0") for cells in levels]
                tree = materialize(
                    _select_contexts(tokens, counts, n_train, min_divergence),
                    counts_dir,
                )
                inverted_index = _union_by_topic(*levels).filter("target < 0")
                states = materialize(
                    _find_states(inverted_index, tree, n_shards), tokens_dir
                )
            pairs = _pair_tokens(corpus, states, max_context, row_type, work_dir)
        scores = materialize(
            _score(pairs, n_train, n_shards, row_type, work_dir).dropDuplicates(["row"])
        )
    return join_results(
        docs, key, scores.withColumn("train_tokens", F.lit(n_train).cast("long"))
    )


class Chunk:
    """A batch of tokenized texts. Each has a begin token, used as context but never predicted."""

    def __init__(self, cell: bytes):
        reuse_freed_memory()
        self.lengths, is_training, self.hashes, self.ids = unpack(cell)
        self.learns = np.repeat(is_training > 0, self.lengths)
        self.predicted = self.ids != BEGIN

    def sequences(self, longest: int, shortest: int = 1) -> list[np.ndarray]:
        """For each length, return the hash of the n-gram ending at each token (-1 if none fits)."""
        keys_by_length = {
            length: np.empty(len(self.ids), np.int64)
            for length in range(shortest, longest + 1)
        }
        for start in range(0, len(self.ids), CACHED_VALUES):
            stop = min(start + CACHED_VALUES, len(self.ids))
            keys = word_hashes = self.hashes.take(
                self.ids[max(start - longest + 1, 0) : stop]
            )
            for length in range(1, longest + 1):
                if length > 1:
                    # Add 1 because mix64 maps 0, the begin token's hash, to itself.
                    keys = word_hashes[length - 1 :] ^ to_signed_key(
                        mix64(keys[:-1] + 1)
                    )
                if length in keys_by_length:
                    keys_by_length[length][stop - len(keys) : stop] = keys
        starts = lengths_to_offsets(self.lengths)[:-1]
        for length, keys in keys_by_length.items():
            for position in range(length - 1):
                keys[starts[self.lengths > position] + position] = -1
        return list(keys_by_length.values())

    def tally(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes for ``length`` and their training counts."""
        if length == 1:
            keys, order = sort_hashes(self.hashes)
            train_counts = np.bincount(self.ids[self.learns], minlength=len(keys))[
                order
            ]
        else:
            (keys,) = self.sequences(length, shortest=length)
            n_valid = np.count_nonzero(keys >= 0)
            packed = keys.view(np.uint64)
            packed <<= 1
            packed |= self.learns
            packed.sort()
            # Positions without a full n-gram were -1 (all bits set), so they sort last as unsigned.
            packed, keys = packed[:n_valid], keys[:n_valid]
            train_counts = packed.astype(np.uint8) & 1
            packed >>= 1
        is_first = run_start_mask(keys)
        counts = train_counts[is_first].astype(np.int32)
        duplicates = np.flatnonzero(~is_first)
        np.add.at(
            counts,
            duplicates - np.arange(1, len(duplicates) + 1),
            train_counts[duplicates].astype(np.int32),
        )
        return keys[is_first], counts

    def longest_states(
        self, state_cells: pa.Table, max_context: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunk's state IDs and the index of each token's longest matching state.

        The states are the root (ID 0) followed by those in the cells from ``_find_states``.
        """
        states = np.zeros(1, np.int64)
        state_indices = np.zeros(len(self.ids), np.int32)
        if len(state_cells):
            _, contexts, state_ids = unpack_cells(state_cells)
            contexts, order = sort_hashes(contexts)
            states = np.append(states, state_ids[order])
            state_by_word = find_hashes(contexts, self.hashes).astype(np.int32) + 1
            state_indices[1:] = state_by_word.take(self.ids[:-1])
            state_indices[~self.predicted] = 0
            positions = np.flatnonzero(state_indices[1:] > 0)
            # Every suffix of a retained context is retained, so a miss ends a token's search.
            for keys in self.sequences(max_context, shortest=2):
                index = find_hashes(contexts, keys.take(positions))
                hits = np.flatnonzero(index >= 0)
                positions = positions[hits]
                state_indices[1:][positions] = index[hits] + 1
        return states, state_indices


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk_ids = count(first_serial())
    for batch in batches:
        for chunk_slice in chunk_slices(batch["text"], CHUNK_BYTES):
            words = split_words(batch["text"][chunk_slice], NOT_SPACE)
            is_training = batch["learns"][chunk_slice].to_numpy(zero_copy_only=False)
            bounds = np.repeat(words.offsets, 2)[1:-1]
            ids = np.insert(
                words.ids + 2, bounds, np.tile([BEGIN, END], len(is_training))
            )
            hashes = np.append([BEGIN, END], words.hashes())
            yield pa.record_batch(
                {
                    "target": [next(chunk_ids)],
                    "cell": [
                        pack(words.counts + 2, is_training, hashes.view(Hashes), ids)
                    ],
                    "rows": to_list_array(
                        [len(is_training)], batch["row"][chunk_slice]
                    ),
                    "n_all": [len(ids)],
                    "n_train": [(words.counts + 1)[is_training].sum()],
                }
            )


def _count_sequences(
    tokens: DataFrame, length: int, build_index: bool, min_count: int, n_shards: int
) -> DataFrame:
    """Return cells giving each chunk the training counts of its distinct n-grams, in hash order.

    Counts below ``min_count`` are reported as 0. Each remaining n-gram is assigned to one of the
    chunks that contain it. With ``build_index``, each shard also writes an inverted index to its
    negative ID, ``-1 - shard``, in two batches. The first lists each frequent context once, with
    the number of chunks that contain it. The second, whose source is also the negative ID, lists
    those chunks grouped by context.
    """

    def emit_local_counts(source: int, cell: bytes) -> Iterator[ShuffleBatch]:
        keys, counts = Chunk(cell).tally(length)
        yield ShuffleBatch(
            source, assign_shards(keys, n_shards), [keys.view(Hashes), counts]
        )

    def aggregate_counts(shard: int, sources, keys, counts) -> Iterator[ShuffleBatch]:
        order, is_first = group_hashes(keys)
        # Skip aggregation for n-grams that occur in only one chunk and are below min_count.
        is_singleton = is_first & np.append(is_first[1:], True)
        candidates = np.flatnonzero(~is_singleton | (counts >= min_count).take(order))
        order, (starts, sizes) = order.take(candidates), runs_from_mask(
            is_first.take(candidates)
        )
        sums = run_sums(counts.take(order), starts)
        frequent = np.flatnonzero(sums >= min_count)
        starts, sizes = starts[frequent], sizes[frequent]
        rows = order.take(concat_ranges(starts, sizes))
        assigned = np.zeros(len(keys), np.uint8)
        totals = _expand_counts(sums[frequent], sizes, rows, len(keys))
        assigned[order[starts]] = 1
        yield ShuffleBatch(shard, sources, [totals, assigned])
        if build_index:
            chunk_ids = sources.take(rows)
            yield ShuffleBatch(shard, -1 - shard, [keys[order[starts]], sizes])
            yield ShuffleBatch(
                -1 - shard, -1 - shard, [chunk_ids, np.zeros(len(chunk_ids), np.uint8)]
            )

    return exchange_cells(
        emit_cells(tokens, emit_local_counts, n_shards), aggregate_counts, n_shards
    )


def _expand_counts(
    counts: np.ndarray, sizes: np.ndarray, rows: np.ndarray, n_rows: int
) -> np.ndarray:
    """Scatter each run's count to its ``rows``, with 0 elsewhere, in the smallest signed dtype."""
    expanded = np.zeros(n_rows, np.min_scalar_type(-counts.max(initial=0) - 1))
    expanded[rows] = np.repeat(counts.astype(expanded.dtype), sizes)
    return expanded


def _select_contexts(
    tokens: DataFrame, counts: list[DataFrame], n_train: int, min_divergence: float
) -> DataFrame:
    """Return ``context`` hashes for contexts that diverge from their suffix, plus their suffixes.

    A context is tested on its frequent next words, with all other words pooled into one bucket.
    The Kullback-Leibler divergence must reach ``min_divergence``, and its total over all
    occurrences must exceed a parameter penalty, as in the Bayesian information criterion (BIC).
    """
    max_context = len(counts) - 1
    suffix_cols = [f"last_{length}" for length in range(1, max_context + 1)]
    long_cols = [*suffix_cols, "n_here", "n_there", "listed", "here", "there"]
    schema = ", ".join(f"{name} long" for name in long_cols) + ", gain double"
    arrow_schema = pa.schema(
        {**dict.fromkeys(long_cols, pa.int64()), "gain": pa.float64()}
    )

    def compute_terms(texts: pa.Table, responses: pa.Table) -> pa.Table:
        levels = _divergence_terms(
            Chunk(texts["cell"][0].as_py()), responses, max_context, n_train
        )
        batches = [pa.record_batch(columns, schema=arrow_schema) for columns in levels]
        return pa.Table.from_batches(batches, arrow_schema)

    responses = _union_by_topic(*counts).groupBy("target")
    partial_terms = (
        tokens.groupBy("target").cogroup(responses).applyInArrow(compute_terms, schema)
    )
    sums = (F.sum(name).alias(name) for name in ("listed", "here", "there", "gain"))
    contexts = partial_terms.groupBy(*suffix_cols, "n_here", "n_there").agg(*sums)
    context_tail_prob, suffix_tail_prob = (
        F.greatest(1 - F.col(name) / F.col(f"n_{name}"), F.lit(1e-12))
        for name in ("here", "there")
    )
    divergence = F.col("gain") + context_tail_prob * F.log(
        context_tail_prob / suffix_tail_prob
    )
    bic_penalty = F.col("listed") * math.log(max(n_train, 1)) / 2
    retained = contexts.filter(
        (divergence >= min_divergence) & (F.col("n_here") * divergence > bic_penalty)
    )
    return retained.select(
        F.explode(F.array(*suffix_cols).cast("array<long>")).alias("context")
    ).distinct()


def _divergence_terms(
    chunk: Chunk, responses: pa.Table, max_context: int, n_train: int
) -> Iterator[list[np.ndarray]]:
    """For each length, yield the partial divergence terms of the n-grams assigned to a chunk.

    A chunk that contains an n-gram also contains its context and the suffixes of both. All four
    counts for a term are therefore local, and no task has to collect all the next words of a
    frequent context.
    """
    keys = chunk.sequences(max_context + 1)
    order, is_first = group_hashes(chunk.hashes)
    word_counts = _expand_counts(
        unpack_cells(_filter_by_topic(responses, 0))[1],
        runs_from_mask(is_first)[1],
        order,
        len(order),
    )
    counts = [np.broadcast_to(n_train, len(chunk.ids)), word_counts.take(chunk.ids)]
    for depth, ngram_keys in enumerate(keys[1:], 1):
        order, is_first = group_hashes(ngram_keys)
        # Skip the first run, which holds the positions without a full n-gram, such as begin tokens.
        bounds = np.flatnonzero(np.append(is_first, True))[1:]
        if len(bounds) == 1:
            return
        _, totals, assigned = unpack_cells(_filter_by_topic(responses, depth))
        frequent = np.flatnonzero(totals > 0)
        run_starts = bounds.take(frequent)
        sizes = bounds[1:].take(frequent) - run_starts
        positions = order.take(concat_ranges(run_starts, sizes))
        counts.append(
            _expand_counts(totals.take(frequent), sizes, positions, len(ngram_keys))
        )
        ends = order.take(run_starts.compress(assigned.take(frequent) > 0))
        if len(ends):
            contexts, context_order = sort_hashes(keys[depth - 1][ends - 1])
            ends, starts = ends[context_order], np.flatnonzero(run_start_mask(contexts))
            ngram_counts, context_totals = counts[-1][ends], counts[-2][ends - 1]
            suffix_counts, suffix_totals = counts[-2][ends], counts[-3][ends - 1]
            kl_terms = (
                ngram_counts
                / context_totals
                * np.log(
                    ngram_counts / context_totals / (suffix_counts / suffix_totals)
                )
            )
            suffix_keys = [
                keys[min(level, depth - 1)][ends[starts] - 1]
                for level in range(max_context)
            ]
            sums = (
                run_sums(column, starts)
                for column in (np.ones_like(ngram_counts), ngram_counts, suffix_counts)
            )
            yield [
                *suffix_keys,
                context_totals[starts],
                suffix_totals[starts],
                *sums,
                np.add.reduceat(kl_terms, starts),
            ]


def _find_states(
    inverted_index: DataFrame, contexts: DataFrame, n_shards: int
) -> DataFrame:
    """Return cells giving each chunk its retained contexts and their 1-based state IDs."""

    def emit_states(
        index_cells: pa.Table, retained: pa.Table
    ) -> Iterator[ShuffleBatch]:
        if not len(index_cells) or not len(retained):
            return
        shard = -1 - retained["target"][0].as_py()
        retained_keys = np.sort(retained["context"].to_numpy())
        matches = []
        for topic in index_cells["topic"].unique().to_pylist():
            senders, values, sizes = unpack_cells(_filter_by_topic(index_cells, topic))
            n_postings = senders.searchsorted(0)
            index = find(retained_keys, values[n_postings:])
            hits = np.flatnonzero(index >= 0)
            hit_indices, posting_indices = expand_runs(
                lengths_to_offsets(sizes[n_postings:]), hits
            )
            matches.append((values[posting_indices], index[hits[hit_indices]]))
        chunk_ids, index = map(np.concatenate, zip(*matches))
        yield ShuffleBatch(
            shard, chunk_ids, [retained_keys[index], 1 + shard + n_shards * index]
        )

    shard = F.shiftright(F.shiftright("context", 32) * n_shards, 31)
    return emit_cogrouped_cells(
        inverted_index, contexts.withColumn("target", -1 - shard), emit_states, n_shards
    )


def _split_by_round(rows: DataFrame) -> list[DataFrame]:
    """Split rows into one DataFrame per round by hashing the chunk ID."""
    return [
        rows.filter(F.pmod(F.xxhash64("target"), F.lit(TURNS)) == round_id)
        for round_id in range(TURNS)
    ]


def _map_chunks(
    texts: list[DataFrame],
    responses: DataFrame,
    map_fn: Callable[..., pa.Table],
    schema: str,
    work_dir: Folder,
) -> list[DataFrame]:
    """Apply ``map_fn`` to each chunk and its responses, materializing one round at a time."""
    parts = []
    for round_inputs in zip(texts, _split_by_round(responses), strict=True):
        left, right = (df.groupBy("target") for df in round_inputs)
        parts.append(
            materialize(left.cogroup(right).applyInArrow(map_fn, schema), work_dir)
        )
    return parts


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _union_by_topic(*dfs: DataFrame) -> DataFrame:
    """Union cell DataFrames, tagging each with its argument index in ``topic``."""
    return _union(
        cells.withColumn("topic", F.lit(topic)) for topic, cells in enumerate(dfs)
    )


def _filter_by_topic(cells: pa.Table, topic: int) -> pa.Table:
    return cells.filter(cells["topic"].to_numpy() == topic)


def _build_state_totals(
    source: int, states: np.ndarray, counts: np.ndarray, n_shards: int
) -> ShuffleBatch:
    """Batch each state's number of positive counts and their sum, targeting negative shard IDs."""
    order = radix_argsort(states)
    states, counts = states.take(order), counts.take(order)
    starts = np.flatnonzero(run_start_mask(states))
    sums = [run_sums(column, starts) for column in (counts > 0, counts)]
    return ShuffleBatch(source, -1 - states[starts] % n_shards, [states[starts], *sums])


def _count_successors(
    pairs: DataFrame, state_totals: DataFrame, n_shards: int
) -> DataFrame:
    """Return cells giving each chunk the distinct and total successor counts of its states."""

    def request_totals(source: int, cell: bytes) -> Iterator[ShuffleBatch]:
        (states,) = unpack(cell)
        yield _build_state_totals(source, states, np.zeros_like(states), n_shards)

    def aggregate_totals(
        shard: int, sources, states, *counts
    ) -> Iterator[ShuffleBatch]:
        is_request = sources > 0
        local_ids = states // n_shards
        sums = [
            np.bincount(local_ids, column).astype(np.int64)[local_ids[is_request]]
            for column in counts
        ]
        yield ShuffleBatch(shard, sources[is_request], [states[is_request], *sums])

    requests = emit_cells(pairs.select("target", "states"), request_totals, n_shards)
    return exchange_cells(
        state_totals.unionByName(requests), aggregate_totals, n_shards
    )


def _pair_tokens(
    corpus: DataFrame,
    states: DataFrame,
    max_context: int,
    row_type: str,
    work_dir: Folder,
) -> list[DataFrame]:
    """Build each chunk's ``states``, distinct (state, word) pairs and token pair IDs (``cell``).

    Pairs are assigned to rounds by word. Each round's pairs are stored in a separate column, so
    a round does not read the pairs of the others.
    """

    def build_pairs(texts: pa.Table, state_cells: pa.Table) -> pa.Table:
        chunk = Chunk(texts["cell"][0].as_py())
        states, state_indices = chunk.longest_states(state_cells, max_context)
        token_pair_ids, requests = _distinct_pairs(chunk, state_indices)
        return pa.table(
            {
                "target": texts["target"],
                "cell": [pack(chunk.lengths - 1, token_pair_ids)],
                "states": [pack(states)],
                "rows": texts["rows"],
                **{
                    f"turn_{round_id}": [cell] for round_id, cell in enumerate(requests)
                },
            }
        )

    round_fields = ", ".join(f"turn_{round_id} binary" for round_id in range(TURNS))
    schema = f"target long, cell binary, states binary, rows array<{row_type}>, {round_fields}"
    return _map_chunks(_split_by_round(corpus), states, build_pairs, schema, work_dir)


def _distinct_pairs(
    chunk: Chunk, state_indices: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Return each predicted token's pair ID and one ``_PairRequests`` cell per round.

    Pair IDs are ordered by round, state and word. Every word is also paired with the root.
    """
    vocab_size = len(chunk.hashes)
    word_rounds = chunk.hashes % TURNS
    word_bits = vocab_size.bit_length()
    state_bits = int(state_indices.max()).bit_length()
    pair_bits = state_bits + word_bits
    non_root = np.flatnonzero(state_indices > 0)
    root_codes = word_rounds << pair_bits | np.arange(vocab_size)
    state_codes = (
        root_codes.take(chunk.ids.take(non_root))
        | state_indices.take(non_root).astype(np.int64) << word_bits
    )
    codes = np.append(root_codes, state_codes)
    order, is_first = group_hashes(codes << (63 - TURNS.bit_length() - pair_bits))
    codes = codes.take(order.compress(is_first))
    pair_ids = np.empty(len(order), np.int32)
    pair_ids[order] = np.cumsum(is_first, dtype=np.int32) - 1
    token_pair_ids = pair_ids.take(chunk.ids)
    token_pair_ids[non_root] = pair_ids[vocab_size:]

    train_mask = chunk.learns & chunk.predicted
    pair_counts = np.bincount(token_pair_ids[train_mask], minlength=len(codes))
    # Root counts include every training token, regardless of which state predicts it.
    pair_counts[pair_ids[:vocab_size]] = np.bincount(
        chunk.ids[train_mask], minlength=vocab_size
    )
    requests = []
    bounds = codes.searchsorted(np.arange(TURNS + 1) << pair_bits)
    for round_id, (start, stop) in enumerate(pairwise(bounds)):
        pair_states = codes[start:stop] >> word_bits & ((1 << state_bits) - 1)
        pair_words = pair_ids.take(codes[start:stop] & ((1 << word_bits) - 1)) - int(
            start
        )
        run_starts, sizes = find_runs(pair_states)
        hashes = chunk.hashes.compress(word_rounds == round_id).view(Hashes)
        requests.append(
            pack(
                hashes,
                pair_states[run_starts],
                sizes,
                pair_words,
                pair_counts[start:stop],
            )
        )
    return token_pair_ids[chunk.predicted], requests


class _PairRequests:
    """The distinct (state, word) pairs that a chunk looks up in one round, root pairs first."""

    def __init__(self, cell: bytes, states: np.ndarray):
        hashes, self.state, self.sizes, self.word, self.seen = unpack(cell)
        self.n_words = len(hashes)
        self.keys = self.per_pair(to_signed_key(mix64(states)))
        self.keys ^= hashes.take(self.word)

    def per_pair(self, state_values: np.ndarray) -> np.ndarray:
        """Expand the chunk's per-state values to one value per pair."""
        return np.repeat(state_values.take(self.state), self.sizes)


def _count_pairs(pairs: DataFrame, round_id: int, n_shards: int) -> DataFrame:
    """Aggregate pair counts on the shards and return corpus totals to each chunk in request order.

    Counts are pre-aggregated to one record per pair and chunk, so frequent words cause no skew.
    """
    shards_per_round = math.ceil(n_shards / TURNS)

    def emit_local_counts(
        source: int, packed_states: bytes, cell: bytes
    ) -> Iterator[ShuffleBatch]:
        (states,) = unpack(packed_states)
        requests = _PairRequests(cell, states)
        keys, order = sort_hashes(requests.keys)
        columns = [
            keys.view(Hashes),
            requests.seen.take(order),
            requests.per_pair(states).take(order),
        ]
        yield ShuffleBatch(source, assign_shards(keys, shards_per_round), columns)

    def aggregate_counts(
        shard: int, sources, keys, counts, states
    ) -> Iterator[ShuffleBatch]:
        order, is_first = group_hashes(keys)
        starts, sizes = runs_from_mask(is_first)
        totals = run_sums(counts.take(order), starts)
        padding = np.zeros(len(keys), np.uint8)
        # Responses share a shuffle with the state totals, so pad them to the same column count.
        # Constant columns take negligible space after compression.
        yield ShuffleBatch(
            shard,
            sources,
            [padding, padding, _expand_counts(totals, sizes, order, len(keys))],
        )
        yield _build_state_totals(-1 - shard, states[order[starts]], totals, n_shards)

    round_pairs = pairs.select("target", "states", f"turn_{round_id}")
    return exchange_cells(
        emit_cells(round_pairs, emit_local_counts, n_shards), aggregate_counts, n_shards
    )


def _score(
    parts: list[DataFrame], n_train: int, n_shards: int, row_type: str, work_dir: Folder
) -> DataFrame:
    """Score each chunk's texts from its pair counts and state totals."""
    pairs = _union(parts)
    round_counts = [
        materialize(_count_pairs(pairs, round_id, n_shards), work_dir)
        for round_id in range(TURNS)
    ]
    successor_counts = materialize(
        _count_successors(pairs, _union(round_counts).filter("target < 0"), n_shards),
        work_dir,
    )

    def score_pairs(
        requests: _PairRequests, responses: pa.Table, n_distinct, totals
    ) -> list[np.ndarray]:
        pair_counts = np.empty_like(requests.keys)
        if len(pair_counts):
            pair_counts[argsort_hashes(requests.keys)] = unpack_cells(responses)[-1]
        root_counts = pair_counts[: requests.n_words]
        base_probs = (root_counts + PSEUDO_COUNT) / (
            n_train + PSEUDO_COUNT * (n_distinct[0] + 1)
        )
        probs = np.maximum(pair_counts - DISCOUNT, 0)
        probs += requests.per_pair(
            CONCENTRATION + DISCOUNT * n_distinct
        ) * base_probs.take(requests.word)
        probs /= requests.per_pair(totals + CONCENTRATION)
        probs[: requests.n_words] = base_probs
        return [
            (root_counts > 0).take(requests.word),
            np.log10(base_probs).take(requests.word),
            np.log10(probs),
        ]

    def score_chunk(texts: pa.Table, responses: pa.Table) -> pa.Table:
        lengths, token_pair_ids = unpack(texts["cell"][0].as_py())
        (states,) = unpack(texts["states"][0].as_py())
        _, response_states, *state_totals = unpack_cells(
            _filter_by_topic(responses, TURNS)
        )
        index = find(response_states, states)
        round_scores = []
        for round_id in range(TURNS):
            requests = _PairRequests(texts[f"turn_{round_id}"][0].as_py(), states)
            round_scores.append(
                score_pairs(
                    requests,
                    _filter_by_topic(responses, round_id),
                    *(column[index] for column in state_totals),
                )
            )
        is_known, base_log_probs, log_probs = (
            np.concatenate(arrays).take(token_pair_ids) for arrays in zip(*round_scores)
        )
        text_ids = lengths_to_run_ids(lengths)
        return pa.table(
            {
                "row": texts["rows"][0].values,
                "n_tokens": lengths,
                "n_known": run_sums(is_known, lengths_to_offsets(lengths)[:-1]),
                "base_score": np.bincount(text_ids, base_log_probs),
                "score": np.bincount(text_ids, log_probs),
            }
        )

    responses = _union_by_topic(*round_counts, successor_counts).filter("target > 0")
    schema = (
        f"row {row_type}, n_tokens long, n_known long, base_score double, score double"
    )
    return _union(_map_chunks(parts, responses, score_chunk, schema, work_dir))
