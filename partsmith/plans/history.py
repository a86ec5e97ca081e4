"""The parts list as it was after each release load, without running the whole job for each.

Texts are split, looked up and classified by the rule once for every version of a
pattern.  What depends on the whole catalog follows for each release, over the versions
that were current then: row numbers, the model, and the parts list.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsmith.operators import releases as rel
from partsmith.operators.units import pattern_facts, pattern_first_row_ids
from partsmith.plans.pipeline import PartsPipeline, PipelineOptions
from partsmith.sources.tables import CatalogInputs

#: A version's key before its pattern's: the places of its first release and of the one that replaced it.
VERSION_KEY = r"^(\d+):(\d+):"


class CatalogHistory:
    """Every release of the catalog loads in ``inputs``; the other tables count in full at each."""

    def __init__(self, inputs: CatalogInputs, options: PipelineOptions | None = None):
        self.inputs, self.options = inputs, options
        self.releases = rel.release_order(inputs.attack_patterns)
        self._after: dict[str, PartsPipeline] = {}

    @cached_property
    def versions(self) -> DataFrame:
        return rel.pattern_versions(self.inputs.attack_patterns, self.releases)

    @cached_property
    def classified(self) -> DataFrame:
        """The units of all versions, classified by the rule, with ``since``, ``until`` and ``firsts``.

        Saved once, so a release's units are read from here and needn't be shuffled or saved for each release.
        Units get ``firsts`` where they are numbered, as all units of a version are together there."""
        p = PartsPipeline(self.inputs, self.options)
        p.replace("current", self.versions.withColumn("pattern_id", F.concat_ws(":", "since", "until", "pattern_id")))
        p.replace("units", p.keep(p.numbered.join(self.first_row_ids(p.split_units), "pattern_id")))
        place = lambda group: F.regexp_extract("pattern_id", VERSION_KEY, group).cast("int")
        units = p.classified.withColumns({"since": place(1), "until": place(2)}).drop("row_id", "first_row_id")
        return units.withColumns({key: F.regexp_replace(key, VERSION_KEY, "") for key in ("pattern_id", "unit_key")})

    def first_row_ids(self, units: DataFrame) -> DataFrame:
        """``firsts`` of each version in ``units``: its pattern's first row id after each release from ``since`` on that had it."""
        key, place = F.col("pattern_id"), lambda group: F.regexp_extract("pattern_id", VERSION_KEY, group).cast("int")
        version = F.struct(F.regexp_replace(key, VERSION_KEY, "").alias("pattern_id"), place(1).alias("since"), place(2).alias("until"), key.alias("key"))
        patterns = pattern_facts(units).withColumn("pattern_id", version)
        current = lambda at: patterns.where((F.col("pattern_id.since") <= at) & (F.col("pattern_id.until") > at))
        firsts = [pattern_first_row_ids(current(at)).withColumn("at", F.lit(at)) for at in range(len(self.releases))]
        each = reduce(DataFrame.unionByName, firsts).groupBy(F.col("pattern_id.key").alias("pattern_id"))
        return each.agg(F.array_sort(F.collect_list(F.struct("at", "first_row_id")))["first_row_id"].alias("firsts"))

    def after(self, release: str) -> PartsPipeline:
        """The job over the catalog after ``release``, from the rule stage on."""
        if release in self._after:
            return self._after[release]
        at = self.releases.index(release)
        p = PartsPipeline(self.inputs, self.options)
        units = self.classified.where((F.col("since") <= at) & (F.col("until") > at)).withColumn("first_row_id", F.get("firsts", F.lit(at) - F.col("since")))
        units = units.withColumn("row_id", F.col("first_row_id") + F.col("unit_pos")).drop("since", "until", "firsts")
        p.replace("units", units)
        p.replace("classified", units)
        self._after[release] = p
        return p

    def _each(self, tables: dict[str, DataFrame]) -> DataFrame:
        named = [table.select(F.lit(release).alias("release"), "*") for release, table in tables.items()]
        return reduce(DataFrame.unionByName, named)

    def parts_lists(self) -> DataFrame:
        """The nested parts list after each release."""
        return self._each({release: self.after(release).nested for release in self.releases})

    def class_changes(self) -> DataFrame:
        """Units whose class differs between the parts tables before and after each release but the first."""
        tables = {release: self.after(release).parts for release in self.releases}
        pairs = list(zip(self.releases, self.releases[1:]))
        if not pairs:
            only = tables[self.releases[0]]
            return self._each({self.releases[0]: rel.class_changes(only, only)})
        return self._each({new: rel.class_changes(tables[old], tables[new]) for old, new in pairs})
