"""Batches of surveys as matrices, for the calculations inside tasks that multiply them out.

A ballot is an array of (`party_id`, `value`) structs with one item per party of a survey.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Rows that list more parties than this between them are taken in smaller portions.
_MAX_MATRIX_WIDTH = 256


def iter_ballot_matrices(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """Yield portions of one parliament's rows: its id, their sorted party ids, and their matrices.

    There is one matrix per ballot column, with NaN where a ballot lacks the party.
    """
    for batch in batches:
        batch = batch.sort_by("parliament_id")
        found = np.unique(
            batch["parliament_id"].to_numpy(), return_index=True, return_counts=True
        )
        for parliament, start, count in zip(*found):
            for parties, matrices in _iter_matrix_chunks(
                batch.slice(start, count).select(columns)
            ):
                yield parliament, parties, matrices


def _iter_matrix_chunks(
    rows: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    party_ids = [
        ballots.flatten().field("party_id").to_numpy() for ballots in rows.columns
    ]
    parties = np.unique(np.concatenate(party_ids))
    if len(parties) > _MAX_MATRIX_WIDTH and rows.num_rows > 1:
        yield from _iter_matrix_chunks(rows.slice(0, rows.num_rows // 2))
        yield from _iter_matrix_chunks(rows.slice(rows.num_rows // 2))
        return
    matrices = []
    for ballots, ids in zip(rows.columns, party_ids):
        matrix = np.full((rows.num_rows, len(parties)), np.nan)
        row_numbers = np.repeat(
            np.arange(rows.num_rows), ballots.value_lengths().to_numpy()
        )
        matrix[row_numbers, np.searchsorted(parties, ids)] = ballots.flatten().field(
            "value"
        )
        matrices.append(matrix)
    yield parties, matrices
