"""Spark SQL helpers for processing arrays within a row in near-linear time."""

from __future__ import annotations


def let(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``name`` to ``value`` in ``body``, evaluating ``value`` exactly once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: str) -> str:
    """Return SQL for an inclusive prefix scan; ``combine`` is a template over ``{a}`` and ``{b}``.

    Each pass doubles the stride, which avoids building an array by appending one element at a time.
    """
    step = combine.format(a="so_far[slot - shiftleft(1, pass)]", b="own")
    return let(
        "elements",
        values,
        f"""aggregate(
            sequence(0, int(log2(greatest(size(elements), 1)))), elements,
            (so_far, pass) -> transform(
                so_far, (own, slot) -> IF(slot < shiftleft(1, pass), own, {step})))""",
    )
