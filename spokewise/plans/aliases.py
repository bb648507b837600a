"""Discover groups of raw make spellings that name the same brand.

The fixed alias table covers a few brands. Exports also carry other
two-letter codes, suffixes (``TREK BICYCLE``, ``NORCO BIKES``) and typos. Three
kinds of evidence link spellings, each as an equi-join over distinct spellings
(never all pairs):

* the same *key*: letters and digits only, generic words such as BICYCLE,
  BIKES or CYCLES removed;
* one edit apart (a typo: one character inserted, deleted or replaced, or two
  neighbours swapped), for keys of at least five characters: keys sharing a
  one-character deletion are the candidates (every such pair shares one), then
  each candidate pair is checked exactly;
* a two-letter code and the most frequent key of three or more characters
  starting with those letters.

Linked spellings form groups (connected components); each group proposes the
brand of the fixed table if a member is listed there, else its most frequent
spelling of three or more characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.labels import MAKE_ALIASES, make_clean
from spokewise.plans.graph import connected_components

# Words that do not identify a brand.
GENERIC_WORDS = ["BICYCLES", "BICYCLE", "BIKES", "BIKE", "CYCLES", "CYCLE", "COMPANY", "CO", "INC", "LTD"]
UNKNOWN_SPELLINGS = set(MAKE_ALIASES["UNKNOWN"]) | {"UNKNOWN"}
MIN_TYPO_LENGTH = 5


def make_key(make: str = "make"):
    """Brand key: upper-case letters and digits with generic words removed."""
    words = F.split(F.regexp_replace(F.upper(F.col(make)), r"[^\p{L}\p{N}]+", " "), " ")
    kept = F.filter(words, lambda w: (w != "") & ~w.isin(GENERIC_WORDS))
    return F.array_join(kept, "")


def _deletions(key: str = "key"):
    """The key itself and every string obtained by deleting one character."""
    k = F.col(key)
    idx = F.sequence(F.lit(1), F.length(k))
    dropped = F.transform(idx, lambda i: F.concat(F.substring(k, 1, i - 1), F.substring(k, i + 1, F.length(k))))
    return F.array_union(F.array(k), dropped)


def _swapped(a: str, b: str):
    """True when ``b`` is ``a`` with two neighbouring characters swapped."""
    x, y = F.col(a), F.col(b)
    positions = F.sequence(F.lit(1), F.greatest(F.length(x) - 1, F.lit(1)))
    swap = F.exists(
        positions,
        lambda i: F.concat(F.substring(x, 1, i - 1), F.substring(x, i + 1, 1), F.substring(x, i, 1),
                           F.substring(x, i + 2, F.length(x))) == y,
    )
    return (F.length(x) == F.length(y)) & (F.length(x) >= 2) & swap


def one_edit_apart(a: str, b: str):
    """At most one insertion, deletion, replacement or swap of neighbours."""
    return (F.levenshtein(F.col(a), F.col(b)) <= 1) | _swapped(a, b)


def make_alias_discovery(t: DataFrame) -> DataFrame:
    """One row per raw make spelling with its proposed brand and group evidence."""
    spellings = (
        t.where(F.col("bike_make").isNotNull())
        .groupBy(F.upper(F.trim("bike_make")).alias("make"))
        .agg(F.count(F.lit(1)).alias("thefts"))
        .where(~F.col("make").isin(list(UNKNOWN_SPELLINGS)))
        .withColumn("key", make_key("make"))
        .where(F.col("key") != "")
        .checkpoint()
    )
    keys = spellings.groupBy("key").agg(F.sum("thefts").alias("thefts"))

    # Evidence 1: the same key -> spelling-to-key edges (keys are the graph's vertices).
    vertices = keys.select(F.col("key").alias("id"))

    # Evidence 2: one edit apart, via shared one-character deletions.
    long_keys = keys.where(F.length("key") >= MIN_TYPO_LENGTH).select("key")
    dels = long_keys.select("key", F.explode(_deletions("key")).alias("d"))
    typo = (
        dels.withColumnRenamed("key", "ka")
        .join(dels.withColumnRenamed("key", "kb"), "d")
        .where(F.col("ka") < F.col("kb"))
        .select("ka", "kb")
        .distinct()
        .where(one_edit_apart("ka", "kb"))
        .select(F.col("ka").alias("src"), F.col("kb").alias("dst"))
    )

    # Evidence 3: two-letter codes. A code that the fixed list explains belongs to its own brand and no other;
    # any other code goes to the most frequent longer key that starts with it. A code has one edge, so it joins no two names.
    codes = keys.where(F.length("key") == 2).select(F.col("key").alias("code"), make_clean(F.col("key")).alias("make"))
    listed = codes.where("make != code").select(F.col("code").alias("src"), make_key("make").alias("dst"))
    longer = keys.where(F.length("key") >= 3).select("key", "thefts", F.substring("key", 1, 2).alias("code"))
    guessed = (
        longer.join(codes.where("make = code"), "code")
        .groupBy("code")
        .agg(F.max_by("key", F.struct("thefts", F.col("key"))).alias("dst"))
        .select(F.col("code").alias("src"), "dst")
    )
    code_edges = listed.join(keys.select(F.col("key").alias("dst")), "dst", "left_semi").select("src", "dst").unionByName(guessed)

    groups = connected_components(vertices, typo.unionByName(code_edges)).withColumnRenamed("id", "key")
    members = spellings.join(groups, "key").withColumn(
        "listed", F.when(make_clean(F.col("make")) != F.col("make"), make_clean(F.col("make")))
    )
    per_group = members.groupBy("component").agg(
        F.max_by("make", F.struct(F.length("key") >= 3, "thefts", F.col("make"))).alias("top_spelling"),
        F.max("listed").alias("listed_brand"),
        F.count_distinct("key").alias("group_keys"),
        F.sum("thefts").alias("group_thefts"),
    )
    return (
        members.join(per_group, "component")
        .select(
            F.col("make").alias("raw_make"),
            "key",
            F.coalesce("listed_brand", "top_spelling").alias("proposed_brand"),
            make_clean(F.col("make")).alias("fixed_brand"),
            "thefts",
            "group_keys",
            "group_thefts",
        )
        .orderBy(F.desc("group_thefts"), "proposed_brand", F.desc("thefts"), "raw_make")
    )
