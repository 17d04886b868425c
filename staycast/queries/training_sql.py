"""DuckDB reference SQL for the model export round trip."""

MODEL_ROUNDTRIP = """
    SELECT model_id, t.tensor_name, input_dim, dropout, array_to_string(t.shape, 'x') AS shape,
           len(t.weights) AS n_weights,
           list_sum(list_transform(t.weights, lambda w, i: i * abs(w::DOUBLE))) AS checksum
    FROM (SELECT model_id, input_dim, dropout, unnest(tensors) AS t FROM saved_models)"""
