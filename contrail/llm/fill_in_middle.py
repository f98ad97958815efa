"""Texts rearranged so that a model learns to fill in a missing middle.

One match of a repeated group over the whole text keeps the end of every
repetition.  Their number is the text's length in units, and the ends of two of
them are the places to cut at.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stand before the prefix, the suffix and the middle of a rearranged text.
MARKS = ("<P>", "<S>", "<M>")
CODE_POINT = "."


def _cuts(unit: str):
    """A function of texts and two numbers each: how many units a text has, and
    the two places, in code points, that the numbers choose."""

    def cut(texts: pd.Series, ones: pd.Series, others: pd.Series) -> pd.DataFrame:
        units = regex.compile(f"({unit})*+", regex.DOTALL)
        rows = []
        for text, one, other in zip(texts, ones, others):
            match = units.fullmatch(text)
            if match is None:
                rows.append((0, 0, 0))
                continue
            ends = match.ends(1)
            n = len(ends)
            ends.append(0)  # so that no unit, at -1, ends at 0
            first, second = sorted((one % (n + 1), other % (n + 1)))
            rows.append((n, ends[first - 1], ends[second - 1]))
        return pd.DataFrame(rows, columns=["n", "first", "second"])

    return F.pandas_udf(cut, "n long, first long, second long")


def _draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 that the seed and the id fix."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    docs: DataFrame,
    rearranged_percent: int = 90,
    suffix_first_percent: int = 20,
    seed: int = 1,
    unit: str = CODE_POINT,
    marks: Sequence[str] = MARKS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The id, ``n`` (units of the text), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output`` of each text.

    A text is cut at two of its n + 1 unit edges into prefix, middle and suffix.
    Form ``psm`` writes them as prefix, suffix, middle, each behind its mark; form
    ``spm``, chosen for ``suffix_first_percent`` of the rearranged texts, writes the
    suffix first; ``plain`` is the text as it is.  Plain are the texts that the draw
    leaves out, empty ones and those that hold a mark themselves.  The seed and the id
    alone fix the draws.

    ``unit`` is a pattern of one unit, a code point by default.  A text that isn't
    made of whole units has 0 of them and stays plain.  A null text counts as empty,
    a null id as an empty one; repeated rows come out repeated.
    """
    one, other, form_draw, order_draw = _draws(id_col, seed)
    prefix_mark, suffix_mark, middle_mark = map(F.lit, marks)
    source = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    cut = source.withColumn("_cut", _cuts(unit)("_text", one, other))
    marked = F.col("_text").contains(prefix_mark) | F.col("_text").contains(suffix_mark) | F.col("_text").contains(middle_mark)
    plain = (F.col("_cut.n") == 0) | marked | (form_draw % 100 >= rearranged_percent)
    form = F.when(plain, "plain").when(order_draw % 100 < suffix_first_percent, "spm").otherwise("psm")
    formed = cut.select(id_col, "_text", "_cut.*", form.alias("form"))
    text, first, second = F.col("_text"), F.col("first").cast("int"), F.col("second").cast("int")
    prefix = F.concat(prefix_mark, F.substring(text, F.lit(1), first))
    suffix = F.concat(suffix_mark, F.substring(text, second + 1, F.length(text)))
    middle = F.concat(middle_mark, F.substring(text, first + 1, second - first))
    output = (
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(text)
    )
    whole = F.col("form") != "plain"
    return formed.select(
        id_col,
        "n",
        "form",
        F.when(whole, F.col("first")).alias("prefix_chars"),
        F.when(whole, F.col("second") - F.col("first")).alias("middle_chars"),
        output.alias("output"),
    )


def restored_text(output: Column, form: Column, marks: Sequence[str] = MARKS) -> Column:
    """The text that :func:`fill_in_middle` made an output of the given form from.

    No mark can start inside a piece and end in the mark behind it, so the first
    place of each mark is its own.
    """

    def after(text: Column, skipped: Column) -> Column:
        return F.substring(text, skipped + 1, F.length(text))

    def halves(mark: str, second_mark: str) -> tuple[Column, Column]:
        """What stands behind the leading mark, and behind the second one."""
        one = F.substring_index(after(front, F.lit(len(mark))), second_mark, 1)
        return one, after(front, F.length(one) + len(mark) + len(second_mark))

    prefix_mark, suffix_mark, middle_mark = marks
    front = F.substring_index(output, middle_mark, 1)
    middle = after(output, F.length(front) + len(middle_mark))
    prefix, suffix = halves(prefix_mark, suffix_mark)
    late_suffix, late_prefix = halves(suffix_mark, prefix_mark)
    return (
        F.when(form == "psm", F.concat(prefix, middle, suffix))
        .when(form == "spm", F.concat(late_prefix, middle, late_suffix))
        .otherwise(output)
    )
