"""Display labels and colour bands used by the dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display text of leg ordinals; any other code shows as its decimal text.
LEG_LABELS = {
    -1: "Unknown", 0: "prestart",
    1: "Upwind 1", 2: "Downwind 1", 3: "Upwind 2", 4: "Downwind 2", 5: "Upwind 3",
    6: "Downwind 3", 7: "Upwind 4", 8: "Downwind 4", 9: "Upwind 5", 10: "Post race",
}

# Display text of the foiling flag.
FOILING_LABELS = {0: "Displacement", 1: "Foiling"}

# Gauge bands: (name, lower bound) from the lowest step up; the first step has
# no lower bound.
SPEED_BANDS = [("green", None), ("orange", 20.0), ("red", 50.0)]
VMG_BANDS = [("green", None), ("orange", 20.0), ("red", 30.0)]
# Wind gauge on 0..24 knots with steps at 70 % and 85 % of the range.
WIND_BANDS = [("green", None), ("orange", 0.70 * 24), ("red", 0.85 * 24)]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_label(c: Column | str, labels: dict[int, str]) -> Column:
    """Label of an integer code, or the code as text when it has none."""
    c = _col(c)
    mapping = F.create_map(*[x for code, text in labels.items() for x in (F.lit(code), F.lit(text))])
    return F.coalesce(F.try_element_at(mapping, c.cast("int")), c.cast("string"))


def leg_label(c: Column | str) -> Column:
    return code_label(c, LEG_LABELS)


def foiling_label(c: Column | str) -> Column:
    return code_label(c, FOILING_LABELS)


def band(c: Column | str, steps: Sequence[tuple[str, float | None]]) -> Column:
    """Name of the highest step whose lower bound is at or below the value;
    NULL for a NULL value."""
    c = _col(c)
    expr = None
    for name, bound in reversed(steps):
        if bound is None:
            expr = F.lit(name) if expr is None else expr.otherwise(F.lit(name))
            continue
        cond = c >= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(c.isNotNull(), expr)
