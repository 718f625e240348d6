"""Sequential greedy matching for the bounded chunks processed within a single task.

Under a single rule, each CRM enrollment, in descending id order, is assigned the latest unmatched
session within its date window. Dates are represented as integer day numbers.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence


def seats_by_day(session_days: Iterable[int]) -> Iterator[tuple[int, int, int]]:
    """Yield each distinct day with its first and last index in ``session_days``, which must be sorted ascending."""
    first_slot = 0
    for day, session_count in Counter(session_days).items():
        yield day, first_slot, first_slot + session_count - 1
        first_slot += session_count


def assign_slots(
    days: Iterable[tuple[int, int, int]],
    enrollment_days: Sequence[int],
    lookback_days: int,
    lookahead_days: int,
) -> Iterator[tuple[int, int, int]]:
    """Greedily assign slots in input order, yielding ``(enrollment index, session day, slot)`` for each match.

    ``days`` lists each day with its first and last free slot, in ascending order. An enrollment gets the last
    free slot of the latest available day from ``lookback_days`` before to ``lookahead_days`` after its own day.
    """
    free_slots = {
        day: [first_slot, last_slot]
        for day, first_slot, last_slot in days
        if first_slot <= last_slot
    }
    available_days = list(free_slots)
    for enrollment_index, enrollment_day in enumerate(enrollment_days):
        day_index = bisect_right(available_days, enrollment_day + lookahead_days) - 1
        if day_index < 0 or available_days[day_index] < enrollment_day - lookback_days:
            continue
        day = available_days[day_index]
        first_slot, last_slot = free_slots[day]
        yield enrollment_index, day, last_slot
        free_slots[day][1] -= 1
        if first_slot == last_slot:
            del available_days[day_index]
