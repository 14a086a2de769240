"""Filter documents by a list of ids, avoiding a shuffle of their text where possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.frames import unnest_columns, nest_columns
from tagtide.operators.skew import fits_broadcast, lookup_join
from tagtide.scratch import Stored, materialize

# Number of low-order bits of an id that give its bit index within a 64-bit word.
_BIT_INDEX_BITS = 6


def filter_by_ids(docs: DataFrame, ids: Stored, listed: bool = True) -> DataFrame:
    """Return rows whose `doc_id` is in the distinct `ids`, or all other rows if `listed` is False. Nulls never match.

    An id list too large to broadcast is packed into a bitmap, which is up to 64 times smaller when ids are
    consecutive. If the bitmap is also too large, this falls back to a join on `doc_id`, which still avoids
    shuffling a table bucketed by that column. All three strategies return the same rows.
    """
    doc_id = F.col("doc_id")
    nested_df = nest_columns(docs, doc_id=doc_id.cast("long"))
    if not fits_broadcast(ids):
        word_index = F.shiftright(doc_id, _BIT_INDEX_BITS)
        bit_index = F.pmod(doc_id, F.lit(1 << _BIT_INDEX_BITS)).cast("int")
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        bitmap = materialize(
            ids.frame.groupBy(word_index.alias("word")).agg(
                F.bit_or(bit_mask).alias("bits")
            )
        )
        if fits_broadcast(bitmap):
            joined_df = nested_df.withColumn("word", word_index).join(
                F.broadcast(bitmap.frame), "word", "left"
            )
            return unnest_columns(
                joined_df.where(F.getbit("bits", bit_index).eqNullSafe(1) == listed)
            )
        bitmap.discard()
    return unnest_columns(
        lookup_join(
            nested_df,
            ids.select("doc_id"),
            ["doc_id"],
            "left_semi" if listed else "left_anti",
        )
    )
