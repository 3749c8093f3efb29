"""First-name similarity between a legal name and a tracker name.

The score is the Ratcliff/Obershelp ratio ``2M / (|a| + |b|)`` of the
lower-cased first whitespace tokens, where ``M`` counts the characters of
the longest common block (earliest in ``a``, then in ``b``) plus, recursively,
those matched to its left and right.  The ratio is asymmetric, so the legal
name always comes first.  Python's ``difflib`` implements exactly this
matcher; the junk heuristic is switched off so long tokens are scored by the
plain algorithm.
"""

from __future__ import annotations

import sys
from difflib import SequenceMatcher
from functools import cache

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def first_token(name: str | None) -> str | None:
    if name is None:
        return None
    tokens = name.lower().split()
    return tokens[0] if tokens else None


def token_ratio(a: str | None, b: str | None) -> float:
    """Ratcliff/Obershelp ratio of two tokens; 0.0 when either is missing."""
    if not a or not b:
        return 0.0
    if a == b:
        return 1.0
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def name_similarity(left: str | None, right: str | None) -> float:
    """Similarity of the first tokens of two full names."""
    return token_ratio(first_token(left), first_token(right))


@F.pandas_udf(T.DoubleType())
def scored_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Arrow-batched first-name similarity, 0.0 where a name is missing; repeated pairs are scored once per batch."""
    score = cache(name_similarity)
    out = pd.Series(0.0, index=left.index)
    both = left.notna() & right.notna()
    out[both] = [score(a, b) for a, b in zip(left[both], right[both])]
    return out


def first_name_similarity(left: Column, right: Column) -> Column:
    """Similarity of the first tokens of two name columns; only names whose tokens differ reach Python."""
    token = lambda name: F.regexp_extract(F.lower(name), r"^\s*(\S*)", 1)
    same = F.coalesce((token(left) == token(right)) & token(left).rlike(r"\p{L}"), F.lit(False))
    return F.when(same, F.lit(1.0)).otherwise(scored_similarity(F.when(~same, left), F.when(~same, right)))
