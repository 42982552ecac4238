"""Column builders that read structure out of a file path.

Three generations of the inventory tooling parse paths differently; each
builder says which convention it follows:

* first generation: split on every '/', empty parts kept (like ``str.split``);
* second generation: POSIX normalisation below a mount point;
* third generation: split on runs of '/' or '\\' with empty parts dropped.

Everything is a native Spark expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A year-month directory name such as 2024-03 stands for chassis data.
DATE_DEPARTMENT_PREFIX = r"^[0-9]{4}-[0-9]{2}"
DATE_DEPARTMENT_EXACT = r"^[0-9]{4}-[0-9]{2}$"
CHASSIS = "chassis"
UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slash_path(path: Column | str) -> Column:
    """Every backslash becomes '/' (first-generation cleaning)."""
    return F.replace(_col(path), F.lit("\\"), F.lit("/"))


def _after_last(path: Column, sep: str) -> Column:
    return F.substring_index(path, sep, -1)


def _free_of(text: Column, chars: str) -> Column:
    """``text`` contains none of ``chars`` (substring tests, not a regex)."""
    cond = None
    for ch in chars:
        c = F.instr(text, ch) == 0
        cond = c if cond is None else cond & c
    return cond


def _suffix(path: Column, forbidden: str) -> Column:
    """Text after the final '.' when it runs to the end of the path, is not
    empty and holds none of ``forbidden``; NULL otherwise.

    Equivalent to extracting ``\\.([^.<forbidden>]+)\\z`` but built from
    plain string functions, which stay far cheaper than a regex per row.
    """
    tail = _after_last(path, ".")
    ok = (F.instr(path, ".") > 0) & (F.length(tail) > 0) & _free_of(tail, forbidden)
    return F.when(ok, tail)


# Characters that end a suffix in each dialect (besides the dot itself).
V1_STOP = "/"
V2_STOP = '\\/:*?"<>|\r\n'
V3_STOP = "/\\"


def extension_v1(path: Column | str) -> Column:
    """Lower-cased suffix without its dot; NULL when there is none."""
    return F.lower(_suffix(_col(path), V1_STOP))


def extension_v2(path: Column | str) -> Column:
    """Lower-cased suffix without its dot, rejecting characters that are not
    allowed in Windows names; ``unknown`` when there is none."""
    return F.coalesce(F.lower(_suffix(_col(path), V2_STOP)), F.lit("unknown"))


def extension_v3(path: Column | str) -> Column:
    """Lower-cased suffix with its dot; NULL when there is none."""
    return F.concat(F.lit("."), F.lower(_suffix(_col(path), V3_STOP)))


def parts_v1(path: Column | str) -> Column:
    return F.split(_col(path), "/", -1)


def depth(path: Column | str) -> Column:
    """Number of '/' plus one."""
    return F.size(parts_v1(path))


def directory(path: Column | str) -> Column:
    """Text before the last '/', or the whole path when it has none."""
    p = _col(path)
    cut = F.length(p) - F.length(_after_last(p, "/")) - F.lit(1)
    return F.when(F.instr(p, "/") > 0, F.substring(p, F.lit(1), cut)).otherwise(p)


def prefix_at(path: Column | str, d: Column | int) -> Column:
    """First ``d`` '/'-separated parts joined by '/', or the whole path if shorter."""
    dd = d if isinstance(d, Column) else F.lit(d)
    return F.call_function("substring_index", _col(path), F.lit("/"), dd)


def leaf_dir(path: Column | str) -> Column:
    """Second-to-last part, '' when the path has a single part."""
    parts = parts_v1(path)
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2)).otherwise(F.lit(""))


def leaf_pair(path: Column | str) -> Column:
    """Last two directory names joined by '/'."""
    parts = parts_v1(path)
    n = F.size(parts)
    return (
        F.when(n >= 3, F.concat_ws("/", F.element_at(parts, -3), F.element_at(parts, -2)))
        .when(n == 2, F.element_at(parts, -2))
        .otherwise(F.lit(""))
    )


def positional_level(path: Column | str, index: int) -> Column:
    """Zero-based part ``index`` of the '/'-split path, NULL when absent."""
    return F.get(parts_v1(path), index)


def components_v3(path: Column | str) -> Column:
    """Parts after splitting on runs of '/' or '\\', empty parts dropped."""
    return F.filter(F.split(slash_path(path), "/", -1), lambda x: x != F.lit(""))


def component_v3(path: Column | str, index: int) -> Column:
    return F.get(components_v3(path), index)


def department_v3(path: Column | str) -> Column:
    """Fourth component; a YYYY-MM name becomes ``chassis``."""
    dep = component_v3(path, 3)
    return F.when(dep.rlike(DATE_DEPARTMENT_EXACT), F.lit(CHASSIS)).otherwise(dep)


def season_v3(path: Column | str) -> Column:
    return component_v3(path, 1)


def file_name(path: Column | str) -> Column:
    """Text after the last '/' or '\\' (the whole path if neither occurs)."""
    return _after_last(slash_path(path), "/")


def file_stem(path: Column | str) -> Column:
    """File name without its final suffix; a dotfile's stem is ''."""
    name = file_name(path)
    suffix = _suffix(name, V3_STOP)
    return F.when(suffix.isNull(), name).otherwise(F.substring(name, F.lit(1), F.length(name) - F.length(suffix) - F.lit(1)))


def remaining_level(path: Column | str, level: int) -> Column:
    """Directory ``level`` (1-based) below the department, never the file name."""
    comps = components_v3(path)
    index = 3 + level
    return F.when(F.size(comps) - 1 > F.lit(index), F.get(comps, index))


def under_mount(path: Column | str, mount: str = "/mnt/") -> dict[str, Column]:
    """Season, event and department below ``mount`` after POSIX normalisation.

    Runs of '/' collapse and '.' components vanish.  Paths outside the mount get
    ``Unknown`` everywhere; a missing level is ``Unknown`` too.
    """
    p = _col(path)
    mount_parts = [m for m in mount.strip("/").split("/") if m]
    comps = F.filter(F.split(p, "/", -1), lambda x: (x != F.lit("")) & (x != F.lit(".")))
    inside = p.startswith("/") & (F.size(comps) > F.lit(len(mount_parts)))
    for i, name in enumerate(mount_parts):
        inside = inside & (F.get(comps, i) == F.lit(name))
    base = len(mount_parts)

    def level(i: int) -> Column:
        return F.when(inside, F.coalesce(F.get(comps, base + i), F.lit(UNKNOWN))).otherwise(F.lit(UNKNOWN))

    dep = level(2)
    dep = F.when(dep.rlike(DATE_DEPARTMENT_PREFIX), F.lit(CHASSIS)).otherwise(dep)
    return {"season": level(0), "event": level(1), "department": dep}
