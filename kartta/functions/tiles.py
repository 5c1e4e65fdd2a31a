"""Map-tile names of the ten-level sheet grid over the Finnish national grid.

The grid is cut into 3 km cells. A cell's full name has seven characters: the
row letter of its 96 km band, the column digit of its 192 km band, three
quadrant digits, a letter for its 6 km cell and a final quadrant digit. The
names of levels 0, 2, 4, 6, 8 and 9 are its first 2..7 characters; an odd
level adds ``L`` or ``R`` (west or east half) to the level below it.

All functions build plain column expressions (integer arithmetic, substrings
and ``when``), so binning a table never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# South-west corner of the sheet system and its cell size, metres.
ORIGIN_X = -460000
ORIGIN_Y = 6570000
CELL = 3000

# Area that has valid names: 13 rows of 96 km and columns 2..6 of 192 km.
MIN_X, MAX_X = -76000, 884000
MIN_Y, MAX_Y = 6570000, 7818000

# Row letters from south to north (no O), and the 6 km cell letters.
ROW_LETTERS = "KLMNPQRSTUVWX"
CELL_LETTERS = "ABCDEFGH"

# Width and height in metres of a tile of level 0..9.
TILE_WIDTH = (192000, 96000, 96000, 48000, 48000, 24000, 24000, 12000, 6000, 3000)
TILE_HEIGHT = (96000, 96000, 48000, 48000, 24000, 24000, 12000, 12000, 6000, 3000)

# Characters of the full name that a level keeps, before any L/R suffix.
PREFIX_LENGTH = (2, 2, 3, 3, 4, 4, 5, 5, 6, 7)

# Exact pattern of a valid name (\z so that a trailing newline does not match).
VALID_NAME = r"^[K-NP-X][2-6]([1-4]{0,3}[LR]?|[1-4]{3}[A-H][1-4]?)\z"

# Anchor names and their fractions of (width, height) from the south-west corner.
ANCHORS = {
    "sw": (0.0, 0.0), "ll": (0.0, 0.0),
    "s": (0.5, 0.0), "d": (0.5, 0.0),
    "se": (1.0, 0.0), "lr": (1.0, 0.0),
    "w": (0.0, 0.5), "l": (0.0, 0.5),
    "0": (0.5, 0.5), "c": (0.5, 0.5),
    "e": (1.0, 0.5), "r": (1.0, 0.5),
    "nw": (0.0, 1.0), "ul": (0.0, 1.0),
    "n": (0.5, 1.0), "u": (0.5, 1.0),
    "ne": (1.0, 1.0), "ur": (1.0, 1.0),
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_valid_area(x: str | Column, y: str | Column) -> Column:
    """True when (x, y) lies in the named area; a tile owns its south and west edges."""
    xc, yc = _col(x), _col(y)
    return (xc >= F.lit(MIN_X)) & (xc < F.lit(MAX_X)) & (yc >= F.lit(MIN_Y)) & (yc < F.lit(MAX_Y))


def cell_east(x: str | Column) -> Column:
    """Index of the 3 km cell column counted from the sheet origin."""
    return F.floor((_col(x) - F.lit(ORIGIN_X)) / F.lit(float(CELL)))


def cell_north(y: str | Column) -> Column:
    """Index of the 3 km cell row counted from the sheet origin."""
    return F.floor((_col(y) - F.lit(ORIGIN_Y)) / F.lit(float(CELL)))


def _quad(e: Column, n: Column, p: int, r: int) -> Column:
    # 1 = SW, 2 = NW, 3 = SE, 4 = NE of the block of p x r cells.
    return F.lit(1) + F.lit(2) * F.pmod(F.floor(e / F.lit(p)), F.lit(2)) + F.pmod(F.floor(n / F.lit(r)), F.lit(2))


def full_name_from_cells(e: str | Column, n: str | Column) -> Column:
    """Seven-character (level-9) name of the 3 km cell with indices (e, n).

    Indices are expected to lie in the valid area; callers guard with ``when``.
    """
    ec, nc = _col(e), _col(n)
    row = F.substring(F.lit(ROW_LETTERS), (F.floor(nc / F.lit(32)) + F.lit(1)).cast("int"), 1)
    column = F.floor(ec / F.lit(64)).cast("string")
    letter_index = F.lit(2) * F.pmod(F.floor(ec / F.lit(2)), F.lit(4)) + F.pmod(F.floor(nc / F.lit(2)), F.lit(2))
    letter = F.substring(F.lit(CELL_LETTERS), (letter_index + F.lit(1)).cast("int"), 1)
    return F.concat(
        row, column,
        _quad(ec, nc, 32, 16).cast("string"),
        _quad(ec, nc, 16, 8).cast("string"),
        _quad(ec, nc, 8, 4).cast("string"),
        letter,
        _quad(ec, nc, 1, 1).cast("string"),
    )


def full_tile_name(x: str | Column, y: str | Column) -> Column:
    """Level-9 name of the cell holding (x, y); null outside the valid area or for null input."""
    return F.when(in_valid_area(x, y), full_name_from_cells(cell_east(x), cell_north(y)))


def name_at_level(full: str | Column, level: int | Column) -> Column:
    """Name at ``level`` (0..9, a literal or a column) of the cell whose full name is given.

    Even levels are prefixes; an odd level appends L when the next character
    of the full name is 1, 2 or A-D (west half) and R otherwise.
    """
    fc = _col(full)
    if isinstance(level, int):
        if not 0 <= level <= 9:
            raise ValueError(f"tile level must be in 0..9, got {level}")
        length = PREFIX_LENGTH[level]
        base = F.substring(fc, 1, length)
        if level % 2 == 0 or level == 9:
            return base
        nxt = F.substring(fc, length + 1, 1)
        return F.concat(base, F.when(nxt.isin("1", "2", "A", "B", "C", "D"), F.lit("L")).otherwise(F.lit("R")))
    lv = _col(level)
    length = F.get(F.array(*[F.lit(v) for v in PREFIX_LENGTH]), lv)
    base = F.substring(fc, F.lit(1), length)
    nxt = F.substring(fc, length + F.lit(1), F.lit(1))
    half = F.when(nxt.isin("1", "2", "A", "B", "C", "D"), F.lit("L")).otherwise(F.lit("R"))
    odd = lv.isin(1, 3, 5, 7)
    return F.when(odd, F.concat(base, half)).otherwise(base)


def tile_of_point(x: str | Column, y: str | Column, level: int = 9) -> Column:
    """Name of the level-``level`` tile holding (x, y); null outside the valid area."""
    return name_at_level(full_tile_name(x, y), level)


def is_valid_name(tile: str | Column) -> Column:
    """True for a name that exactly matches the sheet naming (no trimming or case folding)."""
    t = _col(tile)
    return F.coalesce(t.rlike(VALID_NAME), F.lit(False))


def name_level(tile: str | Column) -> Column:
    """Level 0..9 of a valid name, -1 for an invalid or null one."""
    t = _col(tile)
    has_half = (F.length(t) >= 3) & F.substring(t, -1, 1).isin("L", "R")
    base_len = F.length(t) - F.when(has_half, F.lit(1)).otherwise(F.lit(0))
    even_level = F.get(F.array(*[F.lit(v) for v in (0, 2, 4, 6, 8, 9)]), (base_len - F.lit(2)).cast("int"))
    level = even_level + F.when(has_half, F.lit(1)).otherwise(F.lit(0))
    return F.when(is_valid_name(t), level).otherwise(F.lit(-1)).cast("int")


def level_width(level: str | Column) -> Column:
    """Tile width in metres for level 0..9, null otherwise."""
    lv = _col(level)
    return F.get(F.array(*[F.lit(v) for v in TILE_WIDTH]), lv)


def level_height(level: str | Column) -> Column:
    """Tile height in metres for level 0..9, null otherwise."""
    lv = _col(level)
    return F.get(F.array(*[F.lit(v) for v in TILE_HEIGHT]), lv)


def _digit_bits(ch: Column) -> tuple[Column, Column]:
    # Quadrant digit -> (east bit, north bit); missing digits count as 1 (SW).
    d = F.coalesce(F.when(ch.rlike("^[1-4]$"), ch.try_cast("int")), F.lit(1)) - F.lit(1)
    return F.floor(d / F.lit(2)), F.pmod(d, F.lit(2))


def sw_cell(tile: str | Column) -> tuple[Column, Column]:
    """Cell indices (e, n) of the south-west 3 km cell of a valid tile name.

    An R name starts half its base tile's width further east. Invalid names
    give garbage; callers guard with ``is_valid_name``.
    """
    t = _col(tile)
    row = F.instr(F.lit(ROW_LETTERS), F.substring(t, 1, 1)) - F.lit(1)
    col = F.substring(t, 2, 1).try_cast("int")
    e = col * F.lit(64)
    n = row * F.lit(32)
    for pos, (p, r) in ((3, (32, 16)), (4, (16, 8)), (5, (8, 4)), (7, (1, 1))):
        east, north = _digit_bits(F.substring(t, pos, 1))
        e = e + east * F.lit(p)
        n = n + north * F.lit(r)
    letter = F.substring(t, 6, 1)
    li = F.coalesce(F.when(letter.rlike("^[A-H]$"), F.instr(F.lit(CELL_LETTERS), letter) - F.lit(1)), F.lit(0))
    e = e + F.floor(li / F.lit(2)) * F.lit(2)
    n = n + F.pmod(li, F.lit(2)) * F.lit(2)
    lv = name_level(t)
    east_half = (lv.isin(1, 3, 5, 7)) & (F.substring(t, -1, 1) == F.lit("R"))
    e = e + F.when(east_half, level_width(lv) / F.lit(CELL)).otherwise(F.lit(0))
    return e.cast("long"), n.cast("long")


def tile_sw_corner(tile: str | Column) -> tuple[Column, Column]:
    """Grid (x, y) of a valid tile's south-west corner; null for invalid names."""
    e, n = sw_cell(tile)
    ok = is_valid_name(tile)
    x = F.when(ok, F.lit(float(ORIGIN_X)) + e.cast("double") * F.lit(float(CELL)))
    y = F.when(ok, F.lit(float(ORIGIN_Y)) + n.cast("double") * F.lit(float(CELL)))
    return x, y


def anchor_fraction(anchor: str | Column) -> tuple[Column, Column]:
    """(fx, fy) of an anchor name; null anchor means sw, unknown names give null."""
    a = _col(anchor)
    fx = F.when(a.isNull(), F.lit(0.0))
    fy = F.when(a.isNull(), F.lit(0.0))
    for name, (vx, vy) in ANCHORS.items():
        fx = fx.when(a == F.lit(name), F.lit(vx))
        fy = fy.when(a == F.lit(name), F.lit(vy))
    return fx, fy


def tile_anchor(tile: str | Column, anchor: str | Column) -> tuple[Column, Column]:
    """Grid (x, y) of the named anchor point of a tile; null for invalid tiles or anchors."""
    sx, sy = tile_sw_corner(tile)
    lv = name_level(tile)
    fx, fy = anchor_fraction(anchor)
    return sx + fx * level_width(lv), sy + fy * level_height(lv)
