"""Proposals for people to review: tracker records for employees who lack one, and mailboxes that were probably meant."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peoplelens.functions.similarity import token_ratio
from peoplelens.session import checkpointed

# Ship this module's code with the functions that score names, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Names of each side that a task compares.
BLOCK = 4000


def characters(names: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all names, one after the other, and the row of each."""
    return np.frombuffer("".join(names).encode("utf-32-le"), np.uint32).astype(np.int64), np.repeat(np.arange(len(names)), names.str.len().to_numpy(np.int64))


def letter_counts(names: pd.Series, pairs: bool, classes: int) -> np.ndarray:
    """How often each class of characters, or of ``pairs`` of neighbouring ones, occurs in each name."""
    codes, row = characters(names)
    if pairs:
        inside = row[1:] == row[:-1]
        codes, row = (codes[:-1] * 31 + codes[1:])[inside], row[1:][inside]
    return np.bincount(row * classes + codes % classes, minlength=len(names) * classes).reshape(-1, classes).astype(np.int16)


def common_letters(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices of zeros and ones whose product is the sum of the smaller counts of each pair of rows."""
    most = np.minimum(left.max(axis=0), right.max(axis=0))
    which, least = np.repeat(np.arange(len(most)), most), np.concatenate([np.arange(1, n + 1) for n in most])
    return tuple((side[:, which] >= least).astype(np.float32) for side in (left, right))


def longest_common(left: pd.Series, right: pd.Series, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """At least the length of the longest common subsequence of ``left[a]`` and ``right[b]``; ``left`` has 64 characters at most.

    Each pair has one bit per character of the left name, and all pairs take one
    character of the right name at a time.
    """
    codes, row = characters(left)
    masks = np.zeros((len(left), 32), np.uint64)
    np.bitwise_or.at(masks, (row, codes % 32), np.uint64(1) << (np.arange(len(row)) - np.searchsorted(row, row)).astype(np.uint64))
    codes, row = characters(right)
    start, size = np.searchsorted(row, np.arange(len(right))), right.str.len().to_numpy()[b]
    order = np.argsort(-size)
    a, b, size = a[order], b[order], size[order]
    free = np.full(len(a), ~np.uint64(0))
    for k in range(size.max(initial=0)):
        n = np.searchsorted(-size, -k)
        taken = free[:n] & masks[a[:n], codes[start[b[:n]] + k] % 32]
        free[:n] = (free[:n] + taken) | (free[:n] - taken)
    out = np.empty(len(a), np.int64)
    out[order] = np.bitwise_count(~free)
    return out


def maybe_similar(left: pd.Series, right: pd.Series, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs whose similarity can reach ``least``, by bounds that miss none.

    The matched characters are common to both names, and in the same order.
    Matched blocks are parted by unmatched characters, which bounds their number,
    so most neighbouring characters within them are common too.
    """
    sizes = [side.str.len().to_numpy() for side in (left, right)]
    letters, pairs = (common_letters(*(letter_counts(side, of_pairs, classes) for side in (left, right))) for of_pairs, classes in ((False, 32), (True, 64)))
    short = left.where(sizes[0] <= 64, "")
    found = [np.zeros((2, 0), np.int64)]
    for k in range(0, len(left), 256):
        some, total = slice(k, k + 256), np.add.outer(sizes[0][k : k + 256], sizes[1]).astype(np.float32)
        near = letters[0][some] @ letters[1].T >= least / 2 * total - 1e-3
        near &= pairs[0][some] @ pairs[1].T >= (1.5 * least - 1) * total - 1.001
        a, b = np.divmod(np.flatnonzero(near), len(right))
        a += k
        total = sizes[0][a] + sizes[1][b]
        some = (2 * longest_common(short, right, a, b) >= least * total - 1e-9) | (sizes[0][a] > 64)
        found.append(np.stack([a[some], b[some]]))
    return tuple(np.concatenate(found, axis=1))


def similar_names(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """(left, right, score): distinct names (column ``name``) of both sides that are at least ``least`` alike.

    Each task compares one block of either side; only similar pairs leave it.
    """
    blocks = [side.count() // BLOCK + 1 for side in (left, right)]
    place = lambda n: F.pmod(F.xxhash64("name"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    rows = left.withColumn("a", place(blocks[0])).withColumn("b", every(blocks[1]))
    columns = right.withColumn("b", place(blocks[1])).withColumn("a", every(blocks[0]))

    def compare(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        if own.empty or other.empty:
            return pd.DataFrame({"left": [], "right": [], "score": []}).astype({"left": str, "right": str, "score": float})
        a, b = maybe_similar(own["name"], other["name"], least)
        out = pd.DataFrame({"left": own["name"].to_numpy()[a], "right": other["name"].to_numpy()[b]})
        out["score"] = [token_ratio(x, y) for x, y in zip(out["left"], out["right"])]
        return out[out["score"] >= least]

    return rows.groupBy("a", "b").cogroup(columns.groupBy("a", "b")).applyInPandas(compare, "left string, right string, score double")


def assign_one_to_one(left: DataFrame, right: DataFrame, pairs: DataFrame) -> DataFrame:
    """(a, b, score): rows (id, name) of both sides joined by falling score of their names, each row once at most.

    Ties go to the smaller id on the left, then on the right.  A pair that comes
    first among all pairs of either of its rows is safe to accept, whatever
    happens elsewhere; so every round accepts all such pairs at once.  People who
    share a name are handled together: where two names suit each other better
    than any others, they are paired off in order of their ids.
    """
    accepted = None
    while True:
        names = [side.groupBy("name").agg(F.min("id").alias(f"{to}_id"), F.count(F.lit(1)).alias(f"{to}_n")).withColumnRenamed("name", to) for side, to in ((left, "left"), (right, "right"))]
        live = pairs.join(names[0], "left").join(names[1], "right").withColumn("turn", F.struct((-F.col("score")).alias("less"), "left_id", "right_id"))
        for side in ("left", "right"):
            own = Window.partitionBy(side)
            live = live.withColumn(f"{side}_turn", F.min("turn").over(own)).withColumn(f"{side}_as_good", F.count(F.lit(1)).over(own.orderBy(F.desc("score"))))
        best = live.where("turn = left_turn AND turn = right_turn")
        alone = (F.col("left_as_good") == 1) & (F.col("right_as_good") == 1)
        best = best.select("left", "right", "score", F.when(alone, F.least("left_n", "right_n")).otherwise(1).alias("take"))
        numbered = lambda side: side.withColumn("n", F.row_number().over(Window.partitionBy("name").orderBy("id")))
        first = numbered(left).select(F.col("id").alias("a"), F.col("name").alias("left"), "n").join(best, "left").where("n <= take")
        new = checkpointed(first.join(numbered(right).select(F.col("id").alias("b"), F.col("name").alias("right"), "n"), ["right", "n"]).select("a", "b", "score"))
        accepted = new if accepted is None else accepted.union(new)
        if new.isEmpty():
            return accepted
        left = checkpointed(left.join(new.select(F.col("a").alias("id")), "id", "left_anti"))
        right = checkpointed(right.join(new.select(F.col("b").alias("id")), "id", "left_anti"))


def identity_candidates(hris: DataFrame, bridge: DataFrame, ats: DataFrame, least: float = 0.75) -> DataFrame:
    """A tracker record for each employee without one, proposed by name and one to one.

    Employees whose crosswalk row names no existing record are compared with the
    records that no crosswalk row names.  Case and extra spaces don't matter; a
    missing or blank name matches nobody.  The source tables stay as they are.
    """
    plain = lambda name: F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))
    people = bridge.join(hris.select("EmployeeID"), "EmployeeID", "left_semi").join(ats.select("CandidateID"), "CandidateID", "left_anti")
    records = ats.join(bridge.select("CandidateID"), "CandidateID", "left_anti")
    left = checkpointed(people.select(F.col("EmployeeID").alias("id"), plain("TrueName").alias("name"), "TrueName").where("name != ''"))
    right = checkpointed(records.select(F.col("CandidateID").alias("id"), plain("CandidateName").alias("name"), "CandidateName").where("name != ''"))
    pairs = checkpointed(similar_names(left.select("name").distinct(), right.select("name").distinct(), least))
    matched = assign_one_to_one(left.select("id", "name"), right.select("id", "name"), pairs)
    named = matched.join(left.select(F.col("id").alias("a"), "TrueName"), "a").join(right.select(F.col("id").alias("b"), "CandidateName"), "b")
    return named.select(F.col("a").alias("EmployeeID"), F.col("b").alias("CandidateID"), "TrueName", "CandidateName", F.col("score").alias("NameScore"))


def mailbox_corrections(cases: DataFrame, bridge: DataFrame) -> DataFrame:
    """Employee mailboxes that an unmatched case mailbox probably means: the same but for case and edge spaces, or one character off.

    Two texts are one edit apart only if they are equal after each loses no more
    than one character, so both sides are joined on those shorter forms.
    """
    unmatched = cases.where("Email IS NOT NULL").groupBy("Email").agg(F.count(F.lit(1)).alias("Cases")).join(bridge.select("Email"), "Email", "left_anti")
    known = bridge.where("Email IS NOT NULL").groupBy("Email").agg(F.count(F.lit(1)).alias("People")).withColumnRenamed("Email", "CrosswalkEmail")
    plain = lambda email: F.regexp_replace(F.lower(email), r"(?U)^\s+|\s+$", "")
    places = lambda: F.sequence(F.lit(0), F.length("plain"))
    shorter = lambda: F.transform(places(), lambda k: F.concat(F.substring(F.col("plain"), F.lit(1), k), F.substring(F.col("plain"), k + 2, F.length("plain"))))
    forms = lambda df: df.withColumn("form", F.explode(F.array_distinct(shorter())))
    left, right = unmatched.withColumn("plain", plain("Email")), known.withColumn("plain", plain("CrosswalkEmail"))
    pairs = forms(left).join(forms(right).withColumnRenamed("plain", "other"), "form").drop("form").distinct()
    pairs = pairs.withColumn("Distance", F.levenshtein("plain", "other")).where("Distance <= 1")
    nearest = F.min("Distance").over(Window.partitionBy("Email"))
    return pairs.withColumn("nearest", nearest).where("Distance = nearest").select("Email", "CrosswalkEmail", "Distance", "Cases", "People")


MAILBOX_CORRECTIONS_SQL = r"""
WITH unmatched AS (
  SELECT Email, count(*) AS Cases, regexp_replace(lower(Email), '^\s+|\s+$', '', 'g') AS plain FROM case_log
  WHERE Email IS NOT NULL AND Email NOT IN (SELECT Email FROM id_bridge WHERE Email IS NOT NULL) GROUP BY Email),
known AS (
  SELECT Email, count(*) AS People, regexp_replace(lower(Email), '^\s+|\s+$', '', 'g') AS plain FROM id_bridge WHERE Email IS NOT NULL GROUP BY Email),
pairs AS (
  SELECT u.Email, k.Email AS CrosswalkEmail, CAST(levenshtein(u.plain, k.plain) AS INT) AS Distance, Cases, People
  FROM unmatched u JOIN known k ON abs(length(u.plain) - length(k.plain)) <= 1 AND levenshtein(u.plain, k.plain) <= 1)
SELECT * FROM pairs QUALIFY Distance = min(Distance) OVER (PARTITION BY Email)
"""
