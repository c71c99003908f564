"""Joining keys to the prefixes that they start with, by one sorted sweep in built-in functions.

The keys with a given prefix form an interval of the sort order, and two such intervals are either
nested or apart. In a sweep, the open intervals are therefore a stack: a running sum gives its
depth, and the entry at a depth is the last prefix that was pushed there.

The sort order is cut into ranges of about equally many keys, and a prefix is sent to every range
that its interval touches. Each range is then swept on its own, however many keys a prefix covers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    desc,
    explode,
    get,
    inline,
    last,
    lit,
    pmod,
    sequence,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from schoolrun.llm.corpus import get_shuffle_partitions

_PUSH, _LOOK, _POP = 1, 0, -1
# Sorts after every byte of UTF-8, so prefix + this is the end of the prefix's interval.
_UPPER_BOUND_SENTINEL = b"\xff"

_SAMPLES_PER_RANGE = 20
_MAX_RANGES = 2**13
_BOUNDARY_BYTES = 256


def join_longest_prefix(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """The rows whose ``key`` starts with one of the distinct prefixes, with the longest ``prefix``.

    Both tables are read twice, and the keys should be distinct so that ranges can part them.
    """
    top = last("prefix", ignorenulls=True).over(_running_window("range", "depth"))
    tops = _build_sweep_events(keys, prefixes).withColumn("prefix", top)
    return _filter_matched_keys(tops).select(*keys.columns, "prefix")


def join_all_prefixes(
    keys: DataFrame, prefixes: DataFrame, max_depth: int
) -> DataFrame:
    """As ``with_longest_prefix``, but a row for each prefix. They may nest ``max_depth`` deep."""
    slots = (
        last(when(col("depth") == depth, col("prefix")), True).over(
            _running_window("range")
        )
        for depth in range(1, max_depth + 1)
    )
    stacks = _build_sweep_events(keys, prefixes).withColumn(
        "stack", F.slice(array(*slots), 1, col("depth"))
    )
    return _filter_matched_keys(stacks).select(
        *keys.columns, explode("stack").alias("prefix")
    )


def _build_sweep_events(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Pushes, keys and pops by ``range``, each with the ``depth`` of the stack after it."""
    key = col("key").cast("binary")
    start = col("prefix").cast("binary")
    end = concat(start, lit(_UPPER_BOUND_SENTINEL))
    boundaries = _sample_range_boundaries(
        keys.select(key).union(prefixes.select(start))
    )
    looks = keys.withColumns(
        {
            "range": _find_range_index(key, boundaries),
            "position": key,
            "move": lit(_LOOK),
        }
    )
    touched = sequence(
        _find_range_index(start, boundaries), _find_range_index(end, boundaries)
    )
    moves = (
        struct(
            position.alias("position"), lit(move).alias("move"), pushed.alias("prefix")
        )
        for position, move, pushed in (
            (start, _PUSH, col("prefix")),
            (end, _POP, lit(None)),
        )
    )
    bounds = prefixes.withColumn("range", explode(touched))
    bounds = bounds.select("range", inline(array(*moves)))
    events = looks.unionByName(bounds, allowMissingColumns=True)
    return events.withColumn(
        "depth", F.sum("move").over(_running_window("range")).cast("int")
    )


def _filter_matched_keys(events: DataFrame) -> DataFrame:
    return events.filter((col("move") == _LOOK) & (col("depth") > 0))


def _running_window(*groups: str) -> Window:
    ordered = Window.partitionBy(*groups).orderBy("position", desc("move"))
    return ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _sample_range_boundaries(positions: DataFrame) -> list[str]:
    """Where ranges begin, in hexadecimal, from a bounded draw. They affect only the balance."""
    draws = (
        min(4 * get_shuffle_partitions(positions.sparkSession), _MAX_RANGES)
        * _SAMPLES_PER_RANGE
    )
    drawn = positions.filter(pmod(xxhash64("key"), lit(positions.count() + 1)) < draws)
    starts = drawn.select(F.hex(substring("key", 1, _BOUNDARY_BYTES))).take(2 * draws)
    return sorted(start for (start,) in starts)[::_SAMPLES_PER_RANGE]


def _find_range_index(position: Column, boundaries: list[str]) -> Column:
    """How many boundaries lie at or before a position, by binary search."""
    table = split(lit(",".join(boundaries)), ",")
    steps = lit([2**power for power in range(len(boundaries).bit_length(), -1, -1)])

    def advance(passed: Column, step: Column) -> Column:
        reached = get(table, passed + step - 1) <= F.hex(position)
        return when(reached, passed + step).otherwise(passed)

    return aggregate(steps, lit(0), advance)
