"""SQL text fragments shared by the reference SQL of the jobs.

The jobs state what they return as DuckDB SQL over views named after the
stored tables; tests run that SQL and compare it with the Spark result. These
helpers spell the weekday number, its circle coordinates and the tile names
the same way the column functions define them.
"""

from __future__ import annotations

from kartta.functions.tiles import CELL_LETTERS, ROW_LETTERS
from kartta.functions.weekday import WEEKDAY_NAMES, WEEKDAY_RADIUS

NAMES_LIST = "[" + ", ".join(f"'{n}'" for n in WEEKDAY_NAMES) + "]"


def day_sql(col: str = "vkpv") -> str:
    """Weekday number 1..7 of an exactly spelled name, else 0."""
    return f"coalesce(list_position({NAMES_LIST}, {col}), 0)"


def sin_sql(day: str = "day") -> str:
    return f"({WEEKDAY_RADIUS} * sin(2 * pi() / 7 * {day}))"


def cos_sql(day: str = "day") -> str:
    return f"({WEEKDAY_RADIUS} * cos(2 * pi() / 7 * {day}))"


def in_area_sql(x: str = "x", y: str = "y") -> str:
    return f"({x} >= -76000 AND {x} < 884000 AND {y} >= 6570000 AND {y} < 7818000)"


def full_tile_sql(x: str = "x", y: str = "y") -> str:
    """Level-9 name of the 3 km cell holding (x, y); null outside the named area."""
    e = f"CAST(floor(({x} + 460000) / 3000.0) AS BIGINT)"
    n = f"CAST(floor(({y} - 6570000) / 3000.0) AS BIGINT)"

    def q(p: int, r: int) -> str:
        return f"CAST(1 + 2 * (({e} // {p}) % 2) + (({n} // {r}) % 2) AS VARCHAR)"

    letter = f"substr('{CELL_LETTERS}', CAST(2 * (({e} // 2) % 4) + (({n} // 2) % 2) + 1 AS INTEGER), 1)"
    name = (
        f"substr('{ROW_LETTERS}', CAST({n} // 32 + 1 AS INTEGER), 1) || CAST({e} // 64 AS VARCHAR) || "
        f"{q(32, 16)} || {q(16, 8)} || {q(8, 4)} || {letter} || {q(1, 1)}"
    )
    return f"(CASE WHEN {in_area_sql(x, y)} THEN {name} END)"


def level_name_sql(full: str, level: int) -> str:
    """Name at ``level`` of the cell whose full name is ``full``."""
    length = (2, 2, 3, 3, 4, 4, 5, 5, 6, 7)[level]
    base = f"substr({full}, 1, {length})"
    if level % 2 == 0 or level == 9:
        return base
    return (f"({base} || CASE WHEN substr({full}, {length + 1}, 1) IN ('1', '2', 'A', 'B', 'C', 'D') "
            f"THEN 'L' ELSE 'R' END)")


def clean_points_cte() -> str:
    """CTE ``clean``: located events with both coordinates, their weekday number and circle point."""
    return (
        "clean AS (SELECT row_number() OVER () AS rid, record_id, received_at, CAST(x AS DOUBLE) AS x, "
        f"CAST(y AS DOUBLE) AS y, vkpv, municipality, {day_sql()} AS day FROM located_events "
        "WHERE x IS NOT NULL AND y IS NOT NULL), "
        f"feat AS (SELECT *, {sin_sql()} AS sin, {cos_sql()} AS cos FROM clean)"
    )


def default_run_centres_cte() -> str:
    """CTE ``cen``: centres of the latest library run with weekdays, in the features' four dimensions."""
    return (
        "run AS (SELECT run_id FROM centre_sets WHERE run_kind = 'library_xy_day' "
        "ORDER BY created_at DESC, run_id DESC LIMIT 1), "
        "cen AS (SELECT cluster, x AS cx, y AS cy, "
        f"{sin_sql('day')} AS cs, {cos_sql('day')} AS cc, "
        "bool_and(day IS NOT NULL) OVER () AS four_d FROM centre_sets WHERE run_id = (SELECT run_id FROM run))"
    )


SQ_DIST_SQL = (
    "((f.x - c.cx) * (f.x - c.cx) + (f.y - c.cy) * (f.y - c.cy) + "
    "CASE WHEN c.four_d THEN (f.sin - c.cs) * (f.sin - c.cs) ELSE 0 END + "
    "CASE WHEN c.four_d THEN (f.cos - c.cc) * (f.cos - c.cc) ELSE 0 END)"
)
