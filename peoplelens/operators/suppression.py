"""Turnover for all leaders, without a way to work out the groups that are withheld.

Hiding small groups isn't enough: a single hidden department is the company
less the departments shown.  So a group is shown only if no small group's size
then follows from the sizes shown, whatever they are added to or subtracted from.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelens.functions.expressions import count_when, is_leaver, pct, tenure_band
from peoplelens.operators.governance import MINIMUM_GROUP

# Ship this module's code with the function that decides, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEVELS = ["company", "department", "tenure", "both"]
_PRIME = (1 << 31) - 1


def shown_groups(members: np.ndarray, sizes: np.ndarray, minimum: int) -> np.ndarray:
    """Which groups can be shown, decided in the given order.

    ``members[g, c]`` is 1 if group g holds the smallest groups' cell c.  A
    group's size follows from others if its row is a combination of theirs,
    which elimination finds; it is done modulo a large prime, to stay exact.
    """
    rest = members.astype(np.int64) % _PRIME  # every row less what follows from the groups shown so far
    small = sizes < minimum
    shown = np.zeros(len(sizes), bool)
    for g in np.flatnonzero(~small):
        if rest[g].any():
            pivot = int(np.flatnonzero(rest[g])[0])
            unit = rest[g] * pow(int(rest[g, pivot]), -1, _PRIME) % _PRIME
            after = (rest - rest[:, pivot, None] * unit) % _PRIME
            if (small & rest.any(axis=1) & ~after.any(axis=1)).any():
                continue
            rest = after
        shown[g] = True
    return shown


def complementary_suppression(hris: DataFrame, minimum: int = MINIMUM_GROUP) -> DataFrame:
    """Headcount and turnover of the company, its departments, tenure bands and both together, where they can be shown.

    Groups of fewer than ``minimum`` people are never shown.  The others are
    decided in turn, the largest first, so that what matters most stays visible.
    There are as many groups as departments times tenure bands, whatever the
    number of employees, so one task decides on all.
    """
    staff = hris.select("Department", tenure_band().alias("TenureBand"), "Attrition")
    level = F.element_at(F.array(F.lit("both"), F.lit("department"), F.lit("tenure"), F.lit("company")), (F.grouping_id() + 1).cast("int"))
    groups = staff.cube("Department", "TenureBand").agg(
        level.alias("GroupedBy"), F.count(F.lit(1)).alias("Headcount"), count_when(is_leaver()).alias("Leavers")
    ).where("Headcount > 0")

    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(turn=rows["GroupedBy"].map(LEVELS.index), less=-rows["Headcount"])
        rows = rows.sort_values("TenureBand", na_position="first", kind="stable").sort_values("Department", na_position="first", kind="stable")
        rows = rows.sort_values(["less", "turn"], kind="stable").reset_index(drop=True)
        # NULL is a group of its own, unlike any text
        codes = {column: pd.factorize(rows[column])[0] for column in ("Department", "TenureBand")}
        same = lambda column: np.equal.outer(codes[column], codes[column])
        by = {name: (rows["GroupedBy"] == name).to_numpy()[:, None] for name in LEVELS}
        members = by["company"] | by["department"] & same("Department") | by["tenure"] & same("TenureBand") | by["both"] & same("Department") & same("TenureBand")
        cells = (rows["GroupedBy"] == "both").to_numpy()
        return rows[shown_groups(members[:, cells], rows["Headcount"].to_numpy(), minimum)].drop(columns=["turn", "less"])

    schema = "Department string, TenureBand string, GroupedBy string, Headcount long, Leavers long"
    shown = groups.groupBy().applyInPandas(decide, schema)
    return shown.select("GroupedBy", "Department", "TenureBand", "Headcount", pct("Leavers", "Headcount", 2).alias("TurnoverRatePct"))


def withhold(groups: DataFrame, by: list[str], minimum: int = MINIMUM_GROUP) -> DataFrame:
    """The rows of a cube over ``by`` that can be shown without giving away any group of fewer than ``minimum`` people.

    ``groups`` has a ``Headcount``, and in ``Level`` the cube's ``grouping_id()``.
    The largest groups are decided first, and the coarser of two equally large
    ones.  A cube has one row per combination of categories, whatever the number
    of employees, so one task decides on all.
    """

    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        codes = {column: pd.factorize(rows[column], sort=True)[0] for column in by}  # NULL is a group of its own
        rolled = {column: (rows["Level"].to_numpy() >> (len(by) - 1 - k) & 1).astype(bool) for k, column in enumerate(by)}
        coarse = sum(rolled.values())
        order = np.lexsort([*(codes[column] for column in reversed(by)), -rows["Level"], -coarse, -rows["Headcount"]])
        cells = order[coarse[order] == 0]
        members = np.ones((len(order), len(cells)), bool)
        for column in by:
            members &= rolled[column][order, None] | np.equal.outer(codes[column][order], codes[column][cells])
        return rows.iloc[order[shown_groups(members, rows["Headcount"].to_numpy()[order], minimum)]]

    return groups.where("Headcount > 0").groupBy().applyInPandas(decide, groups.schema)
