"""How fingerprints react to edits: every text against itself with its last third replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.fingerprints import band_lexicon, fingerprint, likeness
from dimflow.operators.keys import assign_keys


def fingerprint_stability(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited form, and how alike they are.

    The edited text's last third comes from the beginning of the next document
    in descending order of ids, or all of it if that is shorter; the first
    follows the last. ``near_edited`` compares a text with its edited form,
    ``near_next`` with the next document.

    A NULL text is empty. NULL ids come last. Rows that repeat an id and a text
    count as one document and get equal results. Other columns are ignored. An
    empty table gives an empty result.
    """
    text = F.coalesce(text_column, F.lit(""))
    row = F.xxhash64(F.col(id_column), F.col(text_column)).alias("row")
    own = docs.select(row, text.alias("text"))
    sizes = (docs.select(row, F.col(id_column).alias("id"), F.char_length(text).cast("long").alias("n"))
             .dropDuplicates(["row"]))
    numbered = assign_keys(sizes, [F.col("id").desc_nulls_last(), "row"], "number")
    last = numbered.agg(F.max("number")).scalar()
    givers = numbered.select(F.col("number").alias("next"), F.col("row").alias("giver"))
    order = (numbered.withColumn("next", F.when(F.col("number") == last, 1).otherwise(F.col("number") + 1))
             .join(givers, "next").select("row", "giver", "id", "n", F.floor(F.col("n") / 3).alias("lent")).checkpoint())

    # Both joins read the same shuffle of texts; of the next document only the part that is lent moves again.
    lent = (own.select(F.col("row").alias("giver"), "text").join(order, "giver")
            .select("row", "id", "n", "giver", "lent", F.substr("text", F.lit(1), F.col("lent").cast("int")).alias("begin"))
            .dropDuplicates(["row"]))
    lexicon = band_lexicon(docs, text_column)
    edited = F.concat(F.substr("text", F.lit(1), (F.col("n") - F.col("lent")).cast("int")), F.col("begin"))
    marked = (own.join(lent, "row").withColumn("lexicon", lexicon)
              .select("row", "giver", "id", F.col("n").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
                      fingerprint(F.col("text"), F.col("lexicon")).alias("fingerprint"),
                      fingerprint(edited, F.col("lexicon")).alias("edited_fingerprint")).checkpoint())
    following = marked.select(F.col("row").alias("giver"), F.col("fingerprint").alias("following")).dropDuplicates(["giver"])
    return (marked.join(following, "giver")
            .select(F.col("id").alias(id_column), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("following")).alias("near_next")))
