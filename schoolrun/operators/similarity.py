"""Match strings within an edit distance of one, without pairwise comparisons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    least,
    left,
    length,
    lit,
    right,
    sequence,
    sha2,
    substr,
)

from schoolrun.functions.text import fingerprint

BLOCK_CHARS = 256


def one_edit_links(texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Map ``(node, text)`` to ``(node, link)`` join keys shared only by texts within one edit.

    Each character and each insertion point in a text yields a pattern: the prefix before it and
    the suffix after it. Two texts are within one insertion, deletion or substitution if and only
    if they share a pattern. A link is the hash of a pattern.

    Building every pattern of a long text would take quadratic time. Instead, the full blocks of
    ``block_chars`` at the start and end of a pattern are hashed once for all patterns that share
    them, and only the middle is split at every position.
    """

    def explode_range(start: Column, end: Column) -> Column:
        return explode(sequence(greatest(start, lit(0)), end))

    text, middle, split_pos, skip_len = map(col, ("text", "middle", "cut", "skip"))
    num_full_blocks = floor(length(text) / block_chars).cast("int")
    head_len = col("head_blocks") * block_chars
    tail_len = col("outer_blocks") * block_chars - head_len
    text_parts = (
        texts.withColumn(
            "outer_blocks", explode_range(num_full_blocks - 1, num_full_blocks)
        )
        .withColumn("head_blocks", explode_range(lit(0), col("outer_blocks")))
        .select(
            "node",
            sha2(left(text, head_len), 256).alias("head"),
            sha2(right(text, tail_len), 256).alias("tail"),
            substr(text, head_len + 1, length(text) - head_len - tail_len).alias(
                "middle"
            ),
        )
    )

    remaining_len = length(middle) - skip_len
    prefix = left(middle, split_pos)
    suffix = substr(middle, split_pos + skip_len + 1)
    pattern = concat_ws(" ", "head", "tail", split_pos.cast("string"), prefix, suffix)
    return (
        text_parts.withColumn(
            "skip", explode_range(lit(0), least(length(middle), lit(1)))
        )
        .withColumn("cut", explode_range(lit(0), remaining_len))
        .filter(greatest(split_pos, remaining_len - split_pos) < block_chars)
        .select("node", fingerprint(pattern).alias("link"))
    )
