"""Assign line numbers within each task, which Spark's text reader cannot do without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from schoolrun.functions.tasks import runs_in_tasks


@runs_in_tasks
def number_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``block_id`` with a 1-based ``row_no`` that restarts whenever the ID changes."""
    last_block_id, last_row_number = None, 0
    for batch in batches:
        block_ids = batch["block_id"].to_numpy()
        indices = np.arange(batch.num_rows)
        block_starts = np.maximum.accumulate(
            indices * (np.diff(block_ids, prepend=block_ids[0]) != 0)
        )
        row_numbers = (
            indices - block_starts + 1 + last_row_number * (block_ids == last_block_id)
        )
        last_block_id = block_ids[-1]
        last_row_number = row_numbers[-1]
        yield batch.drop_columns("block_id").append_column(
            "row_no", pa.array(row_numbers)
        )
