"""Batch inference with text classifiers that were fine-tuned externally and exported to ONNX."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentloom.sources import files

# Limit on the combined size of all models, because every task loads all of them.
MAX_MODEL_BYTES = 2 << 30


def predict_logits(
    tokens_df: DataFrame,
    keep: Sequence[str],
    model_files: Sequence[str],
    batch_size: int = 32,
) -> DataFrame:
    """Return one row per input row and model, with ``keep``, the model index as ``fold``, ``logit_0`` and ``logit_1``.

    ``tokens_df`` must have an ``input_ids`` column. Each model takes ``input_ids`` and optionally ``attention_mask``
    and ``token_type_ids``, and its first output must have two logits per text. Each task loads the models
    once and batches texts of similar length to minimize padding.
    """
    if not model_files:
        raise ValueError("At least one model file is needed.")
    spark = tokens_df.sparkSession
    broadcast_models = []
    remaining_bytes = MAX_MODEL_BYTES
    for path in model_files:
        model_bytes = files.read_bytes(spark, path, remaining_bytes)
        broadcast_models.append(spark.sparkContext.broadcast(model_bytes))
        remaining_bytes -= len(model_bytes)
    num_threads = int(spark.conf.get("spark.task.cpus", "1"))

    @F.arrow_udf("array<struct<logit_0: float, logit_1: float>>")
    def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = num_threads
        sessions = [
            onnxruntime.InferenceSession(model.value, options)
            for model in broadcast_models
        ]
        for sequences in batches:
            lengths = sequences.value_lengths().to_numpy()
            sorted_indices = np.argsort(lengths, kind="stable")
            logits = np.zeros((len(sequences), len(sessions), 2), np.float32)
            for start in range(0, len(sequences), batch_size):
                batch_indices = sorted_indices[start : start + batch_size]
                mask = (
                    np.arange(max(lengths[batch_indices].max(), 1))
                    < lengths[batch_indices, None]
                )
                input_ids = np.zeros(mask.shape, np.int64)
                input_ids[mask] = sequences.take(batch_indices).flatten().to_numpy()
                inputs = {
                    "input_ids": input_ids,
                    "attention_mask": mask.astype(np.int64),
                    "token_type_ids": np.zeros_like(input_ids),
                }
                for fold, session in enumerate(sessions):
                    input_feed = {
                        spec.name: inputs[spec.name] for spec in session.get_inputs()
                    }
                    logits[batch_indices, fold] = session.run(None, input_feed)[0]
            logit_pairs = pa.StructArray.from_arrays(
                list(logits.reshape(-1, 2).T), ["logit_0", "logit_1"]
            )
            yield pa.ListArray.from_arrays(
                np.arange(len(sequences) + 1, dtype=np.int32) * len(sessions),
                logit_pairs,
            )

    logits_per_model = F.posexplode(infer("input_ids")).alias("fold", "logits")
    return tokens_df.select(*keep, logits_per_model).select(*keep, "fold", "logits.*")
