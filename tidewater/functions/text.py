"""Word tokenizer.

A line is lower-cased (full Unicode mapping, so ``İ`` becomes ``i`` plus a combining
dot) and split at every run of non-word characters.  Word characters are letters of
any script, marks, decimal digits, connector punctuation such as ``_`` and the join
controls U+200C/U+200D; the ``(?U)`` flag gives Java's regex exactly that class.

Splitting follows the classic regex-split rules: trailing empty pieces are dropped,
a leading empty piece (the line starts with a separator) is kept as the empty word,
a non-empty line without any word character gives no token, and the empty line
gives one empty token.  Because runs of separators are matched whole, the only empty
pieces are the leading and the trailing ones, so a kept token's position equals its
index in the raw split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Separator: a run of characters outside the Unicode word class.
WORD_SPLIT = r"(?U)\W+"
#: One Unicode word character.
WORD_CHAR = r"(?U)\w"


def has_word_char(text: Column) -> Column:
    """True when the line holds at least one word character."""
    return text.rlike(WORD_CHAR)


def _keep(piece: Column, pos: Column, text: Column) -> Column:
    # a leading empty piece survives only when the line has a word after it, or is empty
    return (piece != F.lit("")) | ((pos == 0) & ((text == F.lit("")) | has_word_char(text)))


def token_array(text: Column) -> Column:
    """The line's tokens as an array (null for a null line)."""
    parts = F.split(F.lower(text), WORD_SPLIT)
    kept = F.filter(parts, lambda w, i: _keep(w, i, text))
    return F.when(text == F.lit(""), F.array(F.lit(""))).otherwise(kept)


def token_rows(df: DataFrame, text_col: str = "value", word: str = "word",
               position: str | None = "position", keep: list[str] | None = None) -> DataFrame:
    """One row per token of ``text_col``, with its 0-based position in the line.

    Uses ``posexplode`` and a row filter rather than a higher-order function, so the
    generator and the filter stay inside whole-stage code generation.
    """
    keep = list(keep if keep is not None else [c for c in df.columns if c != text_col])
    text = F.col(text_col)
    # the empty line splits to no piece in Spark; give it the single empty piece
    pieces = F.when(text == F.lit(""), F.array(F.lit(""))).otherwise(
        F.split(F.lower(text), WORD_SPLIT))
    exploded = df.select(*keep, text.alias("_line"), F.posexplode(pieces).alias("_pos", "_piece"))
    out = exploded.where(_keep(F.col("_piece"), F.col("_pos"), F.col("_line")))
    cols = [*keep]
    if position:
        cols.append(F.col("_pos").cast("int").alias(position))
    cols.append(F.col("_piece").alias(word))
    return out.select(*cols)
