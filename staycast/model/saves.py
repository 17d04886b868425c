"""Per-epoch training checkpoints for resuming an interrupted job."""

from __future__ import annotations

import io
import json
import logging
import uuid
import zipfile

import numpy as np

from staycast.model.descent import TrainState
from staycast.model.network import Network
from staycast.model.training import EpochRecord, Checkpoint
from staycast.sources.folders import Folder

log = logging.getLogger(__name__)


def save_checkpoint(folder: Folder, checkpoint: Checkpoint) -> None:
    """Write a new checkpoint file with the weights, optimizer state, best weights and history."""
    buffer = io.BytesIO()
    np.savez(
        buffer,
        input_dim=checkpoint.best_network.input_dim,
        learner=checkpoint.learner.to_vector(),
        best=checkpoint.best_network.values,
        history=json.dumps(checkpoint.history),
    )
    folder.write_bytes(
        f"{checkpoint.epoch_no:06d}-{uuid.uuid4().hex[:8]}.npz", buffer.getvalue()
    )


def load_latest_checkpoint(folder: Folder) -> Checkpoint | None:
    """Load the latest fully written checkpoint, or return None if there is none."""
    for name in reversed(folder.find("*.npz")):
        try:
            with np.load(io.BytesIO(folder.read_bytes(name))) as archive:
                input_dim = int(archive["input_dim"])
                return Checkpoint(
                    TrainState.from_vector(input_dim, archive["learner"]),
                    Network(input_dim, archive["best"]),
                    tuple(
                        EpochRecord(*record)
                        for record in json.loads(str(archive["history"]))
                    ),
                )
        except (zipfile.BadZipFile, EOFError, ValueError):
            log.warning("Ignoring the half-written save %s in %s", name, folder.path)
    return None
