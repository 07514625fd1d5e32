"""Reproducible sampling by seeded hash order, with exact sizes at any scale.

Each row gets a key from a seeded hash of its flow_id, so a sample depends on
the seed alone, never on partitioning or row order. Keys fall into 65,536 buckets,
and running bucket counts give each bucket's offset. To take a group's first rows,
only the bucket where they end is ranked; all other rows are kept or dropped by
their key alone. A hot group of any size costs one extra aggregate, not a giant window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.catalog import SCENARIO_PRESETS
from flowscope.session import reliable_checkpoint

KEY_BITS = 31
BUCKET_SHIFT = 15  # 2^31 keys -> 65,536 buckets
MAX_GROUPS = 100_000  # groups whose cut-offs are broadcast; more are joined by a shuffle


def hash_key(seed: int, col: str = "flow_id") -> Column:
    """Non-negative 31-bit key from a seeded hash of the row id."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.col(col)), F.lit(1 << KEY_BITS))


def key_rank(df: DataFrame, group: list[str], key: str = "_key", tiebreak: str = "flow_id",
             out: str = "_rank") -> DataFrame:
    """Exact 1-based rank of every row within its group in (key, tiebreak) order.

    Keys are uniform hashes, so every (group, bucket) holds about rows / 65,536
    rows; the rank is the rows of earlier buckets plus a row number inside the
    bucket. No window ever spans a whole group.
    """
    rows = df.withColumn("_b", F.shiftright(F.col(key), BUCKET_SHIFT))
    counts = rows.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_c"))
    running = F.sum("_c").over(Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0))
    cum = counts.select(*group, "_b", (running - F.col("_c")).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*group, "_b").orderBy(key, tiebreak))
    return rows.join(cum, [*group, "_b"]).select(*df.columns, (F.col("_before") + within).alias(out))


def cutoffs(df: DataFrame, group: list[str], quotas: DataFrame, key: str = "_key", tiebreak: str = "flow_id") -> DataFrame:
    """(group, last): key and tiebreak of each group's ``quota``-th row in their order, or of its last one.

    A histogram of keys tells in which bucket that row lies, and only the rows of that bucket are
    ranked. Groups that are absent or have no quota have no row. The result is broadcast if a count
    proves it small.
    """
    rows = df.select(*group, F.shiftright(F.col(key), BUCKET_SHIFT).alias("_b"), F.struct(F.col(key), F.col(tiebreak)).alias("last"))
    counts = rows.groupBy(*group, "_b").agg(F.count("*").alias("_c")).join(quotas.select(*group, "quota"), group)
    running = F.sum("_c").over(Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c")
    edge = reliable_checkpoint(counts.withColumn("_before", running).filter("_before < quota").groupBy(*group).agg(
        F.max("_b").alias("_b"), F.max("_before").alias("_before"), F.first("quota").alias("quota")))
    few = edge.count() <= MAX_GROUPS
    place = F.row_number().over(Window.partitionBy(*group).orderBy("last"))
    ranked = rows.join(F.broadcast(edge) if few else edge, [*group, "_b"]).withColumn("_place", place)
    last = ranked.filter("_place <= quota - _before").groupBy(*group).agg(F.max("last").alias("last"))
    return F.broadcast(last) if few else last


def take_first(df: DataFrame, group: list[str], quotas: DataFrame, key: str = "_key", tiebreak: str = "flow_id") -> DataFrame:
    """The first ``quota`` rows of each group in key order (groups without a quota give none).

    Rows are compared with their group's cut-off, so those left out are neither sorted nor shuffled.
    """
    return df.join(cutoffs(df, group, quotas, key, tiebreak), group).filter(F.struct(F.col(key), F.col(tiebreak)) <= F.col("last")).select(*df.columns)


def uniform_sample(population: DataFrame, n: int, seed: int = 42) -> DataFrame:
    spark = population.sparkSession
    keyed = population.withColumn("_key", hash_key(seed)).withColumn("_g", F.lit(1))
    quota = spark.createDataFrame([(1, int(n))], "_g int, quota long")
    return take_first(keyed, ["_g"], quota).drop("_g", "_key")


def quota_sample(population: DataFrame, plan: DataFrame, targets: DataFrame, seed: int = 42,
                 stratum: str = "stratum", family: str = "family") -> DataFrame:
    """Pool-and-quota sampling per stratum.

    ``plan`` gives per (stratum, family) a pool ``cap`` and a ``quota``;
    ``targets`` gives per stratum the size ``m``. Each family pools its first
    min(cap, rows) rows in key order and gives the first min(quota, pooled) of
    them; pool leftovers then fill the stratum up to m in key order, and a
    stratum over m is trimmed to m in key order.
    """
    keyed = population.withColumn("_key", hash_key(seed))
    grp = [stratum, family]
    rows = keyed.groupBy(*grp).agg(F.count(F.lit(1)).alias("rows"))
    sized = rows.join(plan, grp).select(*grp, F.least(F.col("cap"), F.col("rows")).alias("pooled"), "quota")
    sized = sized.select(*grp, "pooled", F.least(F.col("quota"), F.col("pooled")).alias("base"))
    pool = take_first(keyed, grp, sized.select(*grp, F.col("pooled").alias("quota")))
    ranked = key_rank(pool, grp).join(sized, grp)
    base = ranked.filter(F.col("_rank") <= F.col("base")).drop("_rank", "pooled", "base")
    left = ranked.filter(F.col("_rank") > F.col("base")).drop("_rank", "pooled", "base")
    base_total = sized.groupBy(stratum).agg(F.sum("base").alias("base_total")).join(targets, stratum)
    fill_q = base_total.select(stratum, F.greatest(F.lit(0), F.col("m") - F.col("base_total")).alias("quota"))
    trim_q = base_total.select(stratum, F.least(F.col("m"), F.col("base_total")).alias("quota"))

    def first_of_pool(rows: DataFrame, quotas: DataFrame) -> DataFrame:
        return key_rank(rows, [stratum]).join(quotas, stratum).filter("_rank <= quota").drop("_rank", "quota")
    return first_of_pool(base, trim_q).unionByName(first_of_pool(left, fill_q)).drop("_key")


def balanced_plan(population: DataFrame, targets: DataFrame, cap: DataFrame, stratum: str = "stratum",
                  family: str = "family") -> DataFrame:
    """Equal share per family: quota max(1, m div L) with L the families present in the stratum."""
    fams = population.groupBy(stratum, family).agg(F.count(F.lit(1)).alias("rows"))
    n_fam = fams.groupBy(stratum).agg(F.count(F.lit(1)).alias("L"))
    return (
        fams.join(n_fam, stratum).join(targets, stratum).join(cap, stratum)
        .select(stratum, family, F.col("cap"), F.greatest(F.lit(1), F.floor(F.col("m") / F.col("L"))).alias("quota"))
    )


def balanced_sample(population: DataFrame, n: int, seed: int = 42, cap: int | None = None,
                    stratum: str | None = None, uncapped: bool = False) -> DataFrame:
    """Label-balanced sample of n rows per stratum (one stratum when ``stratum`` is None)."""
    pop = population if stratum else population.withColumn("_s", F.lit("all"))
    s = stratum or "_s"
    strata = pop.select(s).distinct()
    targets = strata.withColumn("m", F.lit(int(n)))
    cap_value = (1 << 62) if uncapped else (cap if cap is not None else max(30, (65 * n) // 100))
    caps = strata.withColumn("cap", F.lit(int(cap_value)).cast("long"))
    plan = balanced_plan(pop, targets, caps, s)
    out = quota_sample(pop, plan, targets, seed, stratum=s)
    return out if stratum else out.drop("_s")


def scenario_quotas(n: int, preset: str) -> list[tuple[str, int]]:
    """Per-family quotas of a preset: max(1, floor(n w / sum w)), shortfall one each in listed order."""
    weights = SCENARIO_PRESETS.get(preset, SCENARIO_PRESETS["Mixed"])
    total_w = sum(w for _, w in weights)
    quotas = [[f, max(1, (n * w) // total_w)] for f, w in weights]
    short = n - sum(q for _, q in quotas)
    i = 0
    while short > 0:
        quotas[i % len(quotas)][1] += 1
        short -= 1
        i += 1
    return [(f, q) for f, q in quotas]


def scenario_sample(population: DataFrame, n: int = 1000, preset: str = "Mixed", seed: int = 42) -> DataFrame:
    spark = population.sparkSession
    quotas = scenario_quotas(n, preset)
    plan = spark.createDataFrame(
        [("all", f, max(25, q), q) for f, q in quotas], "stratum string, family string, cap long, quota long")
    targets = spark.createDataFrame([("all", int(n))], "stratum string, m long")
    pop = population.withColumn("stratum", F.lit("all")).join(F.broadcast(plan.select("family")), "family", "left_semi")
    return quota_sample(pop, plan, targets, seed).drop("stratum")


def global_order(df: DataFrame, key: str, tiebreak: str, out: str = "_order") -> DataFrame:
    """Exact 0-based position of every row in (key, tiebreak) order over the whole frame.

    Spark samples the keys and cuts them into ranges of about equal size, so clustered keys spread
    evenly too. Rows are sorted within their range, and the number of rows in the ranges before
    gives its offset. The sorted rows are checkpointed, so both passes see the same ranges.
    """
    ranges = reliable_checkpoint(df.repartitionByRange(key, tiebreak).sortWithinPartitions(key, tiebreak).withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)  # the id's upper bits number the partition, the lower ones the row in it
    counts = ranges.groupBy(part.alias("_part")).agg(F.count("*").alias("_c"))
    before = F.sum("_c").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c")
    starts = counts.select("_part", before.alias("_start"))
    return ranges.withColumn("_part", part).join(F.broadcast(starts), "_part").select(
        *df.columns, (F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))).alias(out))
