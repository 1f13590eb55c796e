"""The study's two splits as DataFrame operators.

``holdout_split`` draws a stratified share of the valid ratings and keeps
in the holdout only rows whose user and item also occur in the rest, so no
row is lost or copied. ``validation_split`` draws a stratified share of the
development rows and keeps only items present on both sides.
``add_date_features`` adds the release year, stripped title, UTC year rated
and the item's age in the data's last year.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.text import release_year, strip_release_year
from halfstar.functions.time import utc_year
from halfstar.operators.joins import lookup_join
from halfstar.operators.sampling import _checkpointed, stratified_draw
from halfstar.schemas import RATING_COLUMNS

Keep = Callable[[DataFrame], DataFrame]


def keep_known_keys(
    rows: DataFrame, known: DataFrame | Column, keys: list[str], bounds: dict[str, int] | None = None
) -> DataFrame:
    """``rows`` with a boolean ``known_<key>`` per key: the key occurs in ``known``.

    Each key is checked on its own (the user is known and the item is known,
    not the pair). ``bounds`` may give an upper bound of each key's distinct
    values, used for the broadcast size check. Without bounds, the distinct
    ids of every key come from one scan of ``known`` (one grouping set per
    key) and are checkpointed and counted, so they are computed once for
    both the size check and the joins.

    ``known`` may also be a condition that picks the known rows among
    ``rows``. Then only the ids without such a row are looked up; they are few
    where most rows are known ones.
    """
    if isinstance(known, Column):
        out = rows
        for k, (ids, n) in known_ids(rows, keys, lacking=known).items():
            ids = ids.withColumn("_unknown", F.lit(True))
            out = lookup_join(out, ids, [k], "left", row_bytes=16, table_rows=n)
            out = out.withColumn(f"known_{k}", F.col(k).isNotNull() & F.col("_unknown").isNull()).drop("_unknown")
        return out
    if bounds is None:
        tables = known_ids(known, keys)
    else:
        tables = {k: (known.select(k).distinct(), bounds[k]) for k in keys}
    out = rows
    for k in keys:
        ids, n = tables[k]
        ids = ids.withColumn(f"known_{k}", F.lit(True))
        out = lookup_join(out, ids, [k], "left", row_bytes=16, table_rows=n)
        out = out.withColumn(f"known_{k}", F.coalesce(F.col(f"known_{k}"), F.lit(False)))
    return out


def known_ids(known: DataFrame, keys: list[str], lacking: Column | None = None) -> dict[str, tuple[DataFrame, int]]:
    """Per key: the distinct values of ``key`` in ``known`` and their count, from one scan.

    With ``lacking``, only the values none of whose rows meet that condition.
    """
    sets = (
        known.select(*keys, F.lit(False).alias("_met") if lacking is None else lacking.alias("_met"))
        .groupingSets([[k] for k in keys], *keys)
        .agg(F.grouping_id().alias("_g"), F.bool_or("_met").alias("_met"))
        .where(~F.col("_met"))
        .checkpoint(eager=True)
    )
    sizes = {r["_g"]: r["n"] for r in sets.groupBy("_g").agg(F.count("*").alias("n")).collect()}
    out = {}
    every = (1 << len(keys)) - 1
    for i, k in enumerate(keys):
        # grouping_id sets a bit for each key left out of the grouping set.
        g = every ^ (1 << (len(keys) - 1 - i))
        out[k] = (sets.where(F.col("_g") == g).select(k), int(sizes.get(g, 0)))
    return out


def holdout_split(valid: DataFrame, p: float = 0.1, seed: int = 1, keep: Keep = _checkpointed) -> DataFrame:
    """Valid rating rows labelled 'dev' or 'holdout', with ``return_reason``.

    The first ceil(p * n) rows of each rating stratum in the 'holdout' hash
    order are candidates; a candidate whose user or item does not occur
    among the other rows goes back to 'dev' with reason 'user', 'item' or
    'both'. Every input row appears once.
    """
    drawn = stratified_draw(valid.select(*RATING_COLUMNS), "rating", p, "holdout", seed, flag="_cand", keep=keep)
    # The rows are read once to find the ids that only candidates have, and once more for the result.
    drawn = keep_known_keys(drawn, ~F.col("_cand"), ["user_id", "item_id"])
    cand, u, i = F.col("_cand"), F.col("known_user_id"), F.col("known_item_id")
    reason = F.when(~cand | (u & i), F.lit(None)).when(i, F.lit("user")).when(u, F.lit("item")).otherwise(F.lit("both"))
    return drawn.select(
        *RATING_COLUMNS,
        F.when(cand & u & i, F.lit("holdout")).otherwise(F.lit("dev")).alias("split"),
        reason.cast("string").alias("return_reason"),
    )


def add_date_features(dev: DataFrame, last_year: int | None = None, *others: str) -> DataFrame:
    """``dev`` with release_year, the title without its year, year_rated and item_age.

    The release year is read before the title is stripped. item_age is the
    UTC year of the newest timestamp of ``dev`` (or ``last_year``) minus the
    release year. Columns named in ``others`` follow.
    """
    if last_year is None:
        max_ts = dev.agg(F.max("ts")).first()[0]
        last_year = None if max_ts is None else dev.sparkSession.range(1).select(utc_year(F.lit(max_ts))).first()[0]
    return dev.select(
        "user_id",
        "item_id",
        "rating",
        "ts",
        strip_release_year("title").alias("title"),
        "genres",
        release_year("title").alias("release_year"),
        utc_year("ts").alias("year_rated"),
        (F.lit(last_year).cast("bigint") - release_year("title")).alias("item_age"),
        *others,
    )


def validation_draw(dated: DataFrame, p: float = 0.2, seed: int = 1, keep: Keep = _checkpointed) -> DataFrame:
    """Development rows with ``_val``: the first ceil(p * n) rows of each stratum in the 'valid' hash order."""
    return stratified_draw(dated, "rating", p, "valid", seed, flag="_val", keep=keep)


def item_alignment(drawn: DataFrame) -> DataFrame:
    """Per item: train and validation candidates and whether both sides have some."""
    return (
        drawn.groupBy("item_id")
        .agg(F.count_if(~F.col("_val")).alias("n_train"), F.count_if(F.col("_val")).alias("n_validation"))
        .withColumn("kept", (F.col("n_train") > 0) & (F.col("n_validation") > 0))
    )


def align_on_item(drawn: DataFrame, alignment: DataFrame) -> DataFrame:
    """Drawn rows of kept items, labelled 'train' or 'validation'; other rows are dropped."""
    # The dropped items are few, so looking for them seldom moves the rows.
    dropped = alignment.where("not kept").select("item_id")
    rows = lookup_join(drawn.where(F.col("item_id").isNotNull()), dropped, ["item_id"], "left_anti", row_bytes=16)
    return rows.withColumn(
        "split", F.when(F.col("_val"), F.lit("validation")).otherwise(F.lit("train"))
    ).drop("_val")


def validation_split(dated: DataFrame, p: float = 0.2, seed: int = 1, keep: Keep = _checkpointed) -> DataFrame:
    """Dated rows split into 'train' and 'validation', keeping items on both sides."""
    drawn = validation_draw(dated, p, seed, keep)
    return align_on_item(drawn, keep(item_alignment(drawn)))
