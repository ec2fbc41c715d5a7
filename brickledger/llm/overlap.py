"""Exact similarity verification of candidate texts within a task.

Candidates are assigned to comparison groups. Each group has a build side of bounded total size and
any number of probe texts. Each probe is compared with the whole build side at once, then discarded.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from brickledger.llm.arrays import group_indices, concat_ranges
from brickledger.llm.darts import shingle_counts, unit_strips
from brickledger.llm.words import chunk_slices


class GroupMember(NamedTuple):
    """A text in group ``meeting`` with its current ``component``; ``is_visitor`` marks a probe."""

    meeting: int
    is_visitor: bool
    component: int
    strips: np.ndarray


def similar_components(
    batches: Iterator[pa.RecordBatch], width: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield edges ``a``, ``b`` that connect the components of all similar build and probe texts.

    Rows must be sorted by group (``meeting``), build side first. Edges implied by earlier ones are
    omitted, so a group produces fewer edges than it has members.
    """
    edges = []
    for _, members in groupby(
        _iter_group_members(batches, width), attrgetter("meeting")
    ):
        for is_probe_side, side_members in groupby(members, attrgetter("is_visitor")):
            if is_probe_side:
                edges.extend(
                    edge
                    for member in side_members
                    for edge in index.links_to(member, threshold)
                )
            else:
                index = _ShingleIndex(side_members)
    yield pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), ["a", "b"]
    )


def _iter_group_members(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[GroupMember]:
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            shingles = unit_strips(shingle_counts(batch["text"][row_slice], width))
            columns = (
                batch[name][row_slice].to_pylist() for name in GroupMember._fields[:-1]
            )
            yield from map(
                GroupMember,
                *columns,
                np.split(shingles.elements, shingles.offsets[1:-1])
            )


class _ShingleIndex:
    """An inverted index from shingles to the build-side texts that contain them."""

    def __init__(self, members: Iterable[GroupMember]):
        _, _, components, shingles = zip(*members)
        self._components = np.array(components)
        self._sizes = np.array([len(s) for s in shingles])
        all_shingles = np.concatenate(shingles)
        order = np.argsort(all_shingles)
        self._strips, self._holders = (
            all_shingles[order],
            group_indices(self._sizes)[order],
        )

    def links_to(self, probe: GroupMember, threshold: float) -> list[tuple[int, int]]:
        starts = np.searchsorted(self._strips, probe.strips, side="left")
        counts = np.searchsorted(self._strips, probe.strips, side="right") - starts
        if np.count_nonzero(counts) / len(counts) < threshold:
            return []
        intersection_sizes = np.bincount(
            self._holders[concat_ranges(starts, counts)], minlength=len(self._sizes)
        )
        is_similar = (
            intersection_sizes / (self._sizes + len(counts) - intersection_sizes)
            >= threshold
        )
        matched = np.unique(self._components[is_similar])
        self._components[np.isin(self._components, matched)] = probe.component
        return [
            (probe.component, other) for other in matched if other != probe.component
        ]
