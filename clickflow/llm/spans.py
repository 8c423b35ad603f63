"""Cut spans out of texts with column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Positions are code points, the end is exclusive; spans are disjoint and in order.
SPANS = "array<struct<start:int,end:int>>"


def merge_spans(spans: list[tuple[int, int]]) -> list[dict]:
    """Sort spans and join those that overlap or touch."""
    merged: list[dict] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged


def without_spans(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``mark`` in place of each span; unchanged where there are no spans."""
    kept = F.transform(
        F.sequence(F.lit(0), F.size(spans)),
        lambda i: F.substring(
            text,
            F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(0) + 1,
            F.when(i < F.size(spans), F.get(spans, i)["start"]).otherwise(F.length(text))
            - F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(0),
        ),
    )
    return F.when(F.size(spans) > 0, F.array_join(kept, mark)).otherwise(text)
