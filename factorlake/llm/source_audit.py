"""How far each source's vocabulary stands from the rest of its language.

A ``CountVectorizer`` learns the terms of every language: each term carries its language, so one pass over the texts
gives each language a vocabulary of its own, of all terms in at least ``MIN_DOCS`` of its documents.  The exact sparse
vectors of the documents are summed by language and source, term by term, so no task ever holds a whole group.

A term's share is ``1 + floor(10^9 * (count + 5) / (N + 5 * V))``, with ``N`` the group's counted terms and ``V`` the
language's vocabulary: every term has a share, seen or not.  Two sources are compared by the sum of the differences of
their shares.  Terms that neither or only one of them uses are not paired: they follow from how often each count
occurs, of which there are few.

Null texts, languages and sources count as empty strings.  Groups without terms are kept.  Repeated rows count as
often as they stand there; other columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.errors import IllegalArgumentException
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlake.session import checkpoint_dir

MIN_DOCS = 30
#: Terms listed for each source.
TOP_TERMS = 50

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _named(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang, source, term, count`` of every vocabulary term that a source uses.

    A term is a run of letters and of characters beyond ASCII; only A to Z become lower case.
    """
    plain = F.length("text") == F.octet_length("text")
    lower = F.when(plain, F.lower("text")).otherwise(F.translate("text", _UPPER, _LOWER))
    terms = F.split(lower, r"[\x00-\x40\x5B-\x60\x7B-\x7F]+")
    # no term holds a space, so the last one ends the language
    own = F.transform(F.filter(terms, lambda t: t != ""), lambda t: F.concat(F.col("lang"), F.lit(" "), t))
    texts, spark = _named(docs).select("lang", "source", own.alias("terms")), docs.sparkSession
    try:
        model = CountVectorizer(inputCol="terms", outputCol="counts", minDF=float(min_docs),
                                vocabSize=2 ** 31 - 1).fit(texts)
    except IllegalArgumentException:  # no term is in enough documents
        return spark.createDataFrame([], "lang string, source string, term string, count long")
    vector = F.unwrap_udt("counts")
    cells = model.transform(texts).select("lang", "source", F.explode(F.arrays_zip(
        vector["indices"].alias("place"), vector["values"].alias("n"))).alias("cell"))
    sums = cells.groupBy("lang", "source", F.col("cell.place").alias("place")).agg(
        F.sum(F.col("cell.n").cast("long")).alias("count"))
    vocabulary = spark.createDataFrame(pa.table({
        "place": pa.array(range(len(model.vocabulary)), pa.int32()), "word": model.vocabulary}))
    return sums.join(vocabulary, "place").select(
        "lang", "source", F.substring_index("word", " ", -1).alias("term"), "count")


def _share(count: str, total: str) -> Column:
    """A term's share in exact arithmetic: billionths of the ``total`` counted terms and 5 for each in ``n_terms``."""
    return F.expr(f"""1 + coalesce(CAST(1000000000 AS DECIMAL(10)) * CAST({count} + 5 AS DECIMAL(25))
                      DIV nullif(CAST({total} + 5 * n_terms AS DECIMAL(25)), 0), 0)""")


def _pairs(used: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, other, value``: the summed differences of the shares of every two sources of a language."""
    one = groups.select("lang", "source", "n_terms", F.col("unseen").alias("own"), "n_used")
    two = groups.select("lang", F.col("source").alias("other"), F.col("unseen").alias("its"),
                        F.col("n_used").alias("its_used"))
    both = one.join(two, "lang").filter("source <> other")
    # as if no term were used by both ...
    spread = used.groupBy("lang", "source", "share").count()
    apart = spread.join(two, "lang").filter("source <> other").groupBy("lang", "source", "other").agg(
        F.sum(F.col("count") * F.abs(F.col("share") - F.col("its"))).alias("apart"))
    back = apart.select("lang", F.col("source").alias("other"), F.col("other").alias("source"),
                        F.col("apart").alias("apart_back"))
    # ... and what the common terms change
    left = used.select("lang", "term", "source", "share", F.col("unseen").alias("own"))
    right = used.select("lang", "term", F.col("source").alias("other"), F.col("share").alias("its_share"),
                        F.col("unseen").alias("its"))
    common = left.join(right, ["lang", "term"]).filter("source < other").groupBy("lang", "source", "other").agg(
        F.sum(F.expr("abs(share - its_share) - abs(share - its) - abs(its_share - own) + abs(own - its)")).alias("mend"))
    mirrored = common.unionByName(common.select("lang", F.col("other").alias("source"), F.col("source").alias("other"),
                                                "mend"))
    on = ["lang", "source", "other"]
    value = F.expr("""coalesce(apart, 0) + coalesce(apart_back, 0) + coalesce(mend, 0)
                      + (n_terms - n_used - its_used) * abs(own - its)""")
    return both.join(apart, on, "left").join(back, on, "left").join(mirrored, on, "left").select(
        *on, value.alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``, ranked from the greatest value on, equal ones by item.

    Part ``pair`` compares each source with every other of its language.  Part ``term`` lists the ``top_terms`` terms
    whose share in the source exceeds that in its whole language the most.
    """
    checkpoint_dir(docs.sparkSession)
    counts = term_counts(docs, min_docs).checkpoint()
    whole = counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"), F.sum("count").alias("lang_total"))
    own = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count("*").alias("n_used"))
    groups = (_named(docs).select("lang", "source").distinct()
              .join(whole, "lang", "left").join(own, ["lang", "source"], "left")
              .fillna(0, ["n_terms", "lang_total", "total", "n_used"])
              .withColumn("unseen", _share("0", "total")))
    in_lang = F.sum("count").over(Window.partitionBy("lang", "term"))
    used = counts.withColumn("lang_count", in_lang).join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "unseen", _share("count", "total").alias("share"),
        _share("lang_count", "lang_total").alias("lang_share"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = used.filter("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (F.col("share") - F.col("lang_share")).alias("value")).withColumn("rank", ranked).filter(f"rank <= {top_terms}")
    pairs = _pairs(used, groups).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"),
                                        "value").withColumn("rank", ranked)
    return pairs.unionByName(terms)
