"""The additive rating model.

    prediction = mu + b_item + b_user + b_genres + b_year

Effects are fitted once each, in that order, on running residuals:

    effect[g] = sum over rows in group g of (rating - mu - earlier effects) / (n_g + lam)

With ``lam = 0`` an effect is the plain mean residual. ``mu`` is never
shrunk and predictions are not clipped. NULL genres and NULL release years
each form a group that matches NULL. A fit takes several shrinkage values
at once and carries one residual column per value, so all of them share
every scan, shuffle and join.

Effect tables hold one row per group (key, n, b_0 .. b_{m-1}); they stay
distributed, and are materialized so that the lineage of a fit stays short.
Each is joined back through a size-checked lookup join. When a later
effect table (users, as data grows) is too large to broadcast, the rows are
first written clustered by its key, so fitting the effect and joining it back
move no rows; what remains is folded into residual sums per cell of the keys
still to fit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import fits_broadcast, lookup_join
from halfstar.workspace import clustered

# The effects in fitting order: (effect name, grouping column).
EFFECTS: tuple[tuple[str, str], ...] = (
    ("item", "item_id"),
    ("user", "user_id"),
    ("genres", "genres"),
    ("year", "release_year"),
)

# Grouping columns whose NULL value is a group of its own.
NULLABLE_KEYS = frozenset({"genres", "release_year"})

# Estimated bytes per effect-table row for the broadcast size check.
_KEY_BYTES = {"item_id": 8, "user_id": 8, "release_year": 8, "genres": 64}


def _b(j: int) -> str:
    return f"b_{j}"


def _r(j: int) -> str:
    return f"_res_{j}"


@dataclass
class EffectTable:
    name: str
    key: str
    table: DataFrame
    n_rows: int


@dataclass
class AdditiveModel:
    """mu, the shrinkage values and one effect table per effect, in order."""

    mu: float
    lambdas: list[float]
    effects: list[EffectTable] = field(default_factory=list)

    def effect(self, name: str) -> EffectTable:
        for e in self.effects:
            if e.name == name:
                return e
        raise KeyError(name)


Materializer = Callable[[str, DataFrame], DataFrame]


def _keep(name: str, df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def global_mean(train: DataFrame) -> tuple[float, int]:
    """Mean rating and row count of ``train``."""
    row = train.agg(F.avg("rating").alias("mu"), F.count("*").alias("n")).first()
    return row["mu"], row["n"]


def join_effect(rows: DataFrame, effect: EffectTable, m: int, counted: DataFrame | None = None) -> DataFrame:
    """``rows`` with the effect's ``b_j`` columns looked up by its key (NULL when unseen).

    ``counted`` is as in ``lookup_join``: the rows before earlier lookups, which would else run again to be counted.
    """
    cols = [effect.key] + [_b(j) for j in range(m)]
    null_safe = [effect.key] if effect.key in NULLABLE_KEYS else []
    return lookup_join(
        rows,
        effect.table.select(*cols),
        [effect.key],
        "left",
        null_safe=null_safe,
        row_bytes=_row_bytes(effect, m),
        table_rows=effect.n_rows,
        counted=counted,
    )


def _row_bytes(effect: EffectTable, m: int) -> int:
    return _KEY_BYTES.get(effect.key, 32) + 8 * m + 16


def fit_additive(
    train: DataFrame,
    lambdas: Sequence[float],
    mu: float | None = None,
    effects: Sequence[tuple[str, str]] = EFFECTS,
    materialize: Materializer = _keep,
    items: DataFrame | None = None,
) -> AdditiveModel:
    """Fit the effects for every shrinkage value in ``lambdas`` at once.

    ``mu`` defaults to the mean rating of ``train``. ``items`` may give the
    ``item_sums`` of ``train``, the first effect being the item's. The rows
    must then carry them and be clustered by user; such a fit moves sums only.
    """
    lambdas = [float(v) for v in lambdas]
    m = len(lambdas)
    if mu is None:
        mu, _ = global_mean(train)
    if mu is None:
        raise ValueError("cannot fit on an empty training set")
    keys = [k for _, k in effects]
    # ``_w`` rows stand behind each line and ``_res_j`` holds their residual sum:
    # one row each at first, then cells of the keys still to fit.
    model = AdditiveModel(mu=mu, lambdas=lambdas)
    spark = train.sparkSession
    left = [F.col("rating") - F.lit(mu) for _ in range(m)]
    groups = None
    if items is None:
        groups = train.agg(F.count("*").alias("_rows"), *[F.approx_count_distinct(k).alias(k) for k in keys]).first()
    else:
        of_item = [(F.col("sum_i") - F.col("n_i") * F.lit(mu)) / (F.col("n_i") + F.lit(v)) for v in lambdas]
        left = [left[j] - of_item[j] for j in range(m)]
        name, key = effects[0]
        table = items.select(key, F.col("n_i").alias("n"), *[of_item[j].alias(_b(j)) for j in range(m)])
        table = materialize(name, table)
        model.effects.append(EffectTable(name, key, table, table.count()))
    done = len(model.effects)
    rows = train.select(
        *keys[done:], F.lit(1).cast("bigint").alias("_w"), *[left[j].alias(_r(j)) for j in range(m)]
    )
    folded = False
    for i, (name, key) in enumerate(effects[done:], start=done):
        width = _KEY_BYTES.get(key, 32) + 8 * m + 16
        by_key = i > 0 and not folded and key not in NULLABLE_KEYS
        by_key = by_key and (items is not None or not fits_broadcast(spark, groups[key], width))
        if by_key and items is None:
            rows = clustered(rows.select(*keys[i:], "_w", *[_r(j) for j in range(m)]), key, n_rows=groups["_rows"])
        grouped = rows.groupBy(key).agg(
            F.sum("_w").alias("n"), *[F.sum(_r(j)).alias(f"_s_{j}") for j in range(m)]
        )
        table = grouped.select(
            key,
            F.col("n").cast("bigint").alias("n"),
            *[(F.col(f"_s_{j}") / (F.col("n") + F.lit(lambdas[j]))).alias(_b(j)) for j in range(m)],
        )
        table = materialize(name, table)
        effect = EffectTable(name, key, table, table.count())
        model.effects.append(effect)
        if i + 1 < len(effects):
            if by_key:
                rows = rows.join(table.drop("n").hint("shuffle_hash"), key, "left")
            else:
                rows = join_effect(rows, effect, m, None if folded else train)
            rows = rows.withColumns(
                {_r(j): F.col(_r(j)) - F.col("_w") * F.col(_b(j)) for j in range(m)}
            ).drop(*[_b(j) for j in range(m)])
            if by_key:
                rows = _fold_into_cells(rows, keys[i + 1:], m).checkpoint()
                folded = True
    return model


def _fold_into_cells(rows: DataFrame, keys: Sequence[str], m: int) -> DataFrame:
    """Residual sums per distinct combination of the keys still to fit.

    Every remaining effect is constant within such a cell, so its fit and
    the residual updates are exact on the cells. The fold is a map-side
    combined aggregate, so no later step joins or shuffles single ratings.
    """
    return rows.groupBy(*keys).agg(
        F.sum("_w").alias("_w"), *[F.sum(_r(j)).alias(_r(j)) for j in range(m)]
    )


def predict(rows: DataFrame, model: AdditiveModel, upto: int | None = None) -> DataFrame:
    """``rows`` with ``prediction_j`` per shrinkage value, using the first ``upto`` effects.

    A prediction is NULL when one of the row's keys has no group.
    """
    m = len(model.lambdas)
    effects = model.effects if upto is None else model.effects[:upto]
    out = rows
    preds: list[Column] = [F.lit(model.mu) for _ in range(m)]
    for e in effects:
        out = join_effect(out, e, m, rows)
        renamed = {_b(j): f"_{e.name}_{j}" for j in range(m)}
        out = out.withColumnsRenamed(renamed)
        preds = [preds[j] + F.col(renamed[_b(j)]) for j in range(m)]
    out = out.withColumns({f"prediction_{j}": preds[j] for j in range(m)})
    drop = [f"_{e.name}_{j}" for e in effects for j in range(m)]
    return out.drop(*drop)


def nested_predictions(rows: DataFrame, model: AdditiveModel) -> DataFrame:
    """Predictions of the nested models: mean only, then adding one effect at a time.

    Uses the first shrinkage value. Adds ``prediction_0`` (mean) to
    ``prediction_k`` (k effects).
    """
    out = rows
    pred: Column = F.lit(model.mu)
    cols = {"prediction_0": pred}
    for k, e in enumerate(model.effects, start=1):
        out = join_effect(out, e, 1, rows).withColumnRenamed(_b(0), f"_{e.name}")
        pred = pred + F.col(f"_{e.name}")
        cols[f"prediction_{k}"] = pred
    out = out.withColumns(cols)
    return out.drop(*[f"_{e.name}" for e in model.effects])


def rmse_columns(prediction: str, label: str = "rating", suffix: str = "") -> list[Column]:
    """Aggregates: RMSE over rows with a prediction, scored rows and missing rows."""
    err = F.col(label) - F.col(prediction)
    return [
        F.sqrt(F.avg(err * err)).alias(f"rmse{suffix}"),
        F.count(prediction).alias(f"n_scored{suffix}"),
        (F.count("*") - F.count(prediction)).alias(f"n_missing{suffix}"),
    ]


def rmse(df: DataFrame, label: str = "rating", prediction: str = "prediction", cold_start: str = "drop") -> DataFrame:
    """One row: rmse, n_scored, n_missing.

    ``cold_start="drop"`` scores only rows with a prediction; ``"null"``
    gives a NULL rmse when any row lacks one.
    """
    out = df.agg(*rmse_columns(prediction, label))
    if cold_start == "null":
        out = out.withColumn("rmse", F.when(F.col("n_missing") == 0, F.col("rmse")))
    elif cold_start != "drop":
        raise ValueError("cold_start must be 'drop' or 'null'")
    return out


def score_sums(rows: DataFrame, model: AdditiveModel) -> DataFrame:
    """One row: ``rmse_j``, ``n_scored_j`` and ``n_missing_j`` per shrinkage value.

    Rows with a prediction are scored. The user effect is applied to per-user
    sums of the residual e left by the other effects, since
    sum (e - b_u)^2 = sum e^2 - 2 b_u sum e + k b_u^2; single ratings are
    never joined or shuffled on the user, so a hot user costs one row per
    map task. A model without a user effect is scored row by row.
    """
    m = len(model.lambdas)
    user = next((e for e in model.effects if e.key == "user_id"), None)
    if user is None:
        aggs = []
        for j in range(m):
            aggs.extend(rmse_columns(f"prediction_{j}", suffix=f"_{j}"))
        return predict(rows, model).agg(*aggs)
    out = rows
    resid: list[Column] = [F.col("rating") - F.lit(model.mu) for _ in range(m)]
    for e in model.effects:
        if e is user:
            continue
        out = join_effect(out, e, m, rows)
        renamed = {_b(j): f"_{e.name}_{j}" for j in range(m)}
        out = out.withColumnsRenamed(renamed)
        resid = [resid[j] - F.col(renamed[_b(j)]) for j in range(m)]
    per_user = (
        out.select("user_id", *[resid[j].alias(f"_e_{j}") for j in range(m)])
        .groupBy("user_id")
        .agg(
            F.count("*").alias("_rows"),
            *[F.count(f"_e_{j}").alias(f"_k_{j}") for j in range(m)],
            *[F.sum(f"_e_{j}").alias(f"_se_{j}") for j in range(m)],
            *[F.sum(F.col(f"_e_{j}") * F.col(f"_e_{j}")).alias(f"_see_{j}") for j in range(m)],
        )
    )
    scored = join_effect(per_user, user, m, user.table)
    aggs = [F.sum("_rows").alias("_rows")]
    for j in range(m):
        b = F.col(_b(j))
        sse = F.col(f"_see_{j}") - 2 * b * F.col(f"_se_{j}") + F.col(f"_k_{j}") * b * b
        aggs.append(F.sum(F.when(b.isNotNull(), sse)).alias(f"_sse_{j}"))
        aggs.append(F.sum(F.when(b.isNotNull(), F.col(f"_k_{j}")).otherwise(F.lit(0))).alias(f"_k_{j}"))
    return _rmse_from_sums(scored.agg(*aggs), m)


def nested_scores(rows: DataFrame, model: AdditiveModel) -> DataFrame:
    """One row: ``rmse_k``, ``n_scored_k``, ``n_missing_k`` of the nested models.

    Model k predicts with mu and the first k effects, using the first
    shrinkage value; rows with a prediction are scored. As in
    ``score_sums``, the user effect is applied to per-user sums of the
    residuals, so single ratings are never joined on the user. Rows that
    carry their item's ``item_sums`` over the fitted rows are not joined on
    the item either.
    """
    effects = model.effects
    user = next((e for e in effects if e.key == "user_id"), None)
    if user is None:
        aggs = []
        for k in range(len(effects) + 1):
            aggs.extend(rmse_columns(f"prediction_{k}", suffix=f"_{k}"))
        return nested_predictions(rows, model).agg(*aggs)
    out = rows
    for e in effects:
        if e.key == "item_id" and ITEM_SUM_COLUMNS <= set(rows.columns):
            of_item = (F.col("sum_i") - F.col("n_i") * F.lit(model.mu)) / (F.col("n_i") + F.lit(model.lambdas[0]))
            out = out.withColumn(f"_{e.name}", of_item)
        elif e is not user:
            out = join_effect(out, e, 1, rows).withColumnRenamed(_b(0), f"_{e.name}")
    resid: Column = F.col("rating") - F.lit(model.mu)
    uses_user = []
    cols = []
    for k in range(len(effects) + 1):
        if k > 0 and effects[k - 1] is not user:
            resid = resid - F.col(f"_{effects[k - 1].name}")
        uses_user.append(any(e is user for e in effects[:k]))
        cols.append(resid.alias(f"_e_{k}"))
    n = len(cols)
    per_user = (
        out.select("user_id", *cols)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("_rows"),
            *[F.count(f"_e_{k}").alias(f"_k_{k}") for k in range(n)],
            *[F.sum(f"_e_{k}").alias(f"_se_{k}") for k in range(n)],
            *[F.sum(F.col(f"_e_{k}") * F.col(f"_e_{k}")).alias(f"_see_{k}") for k in range(n)],
        )
    )
    scored = join_effect(per_user, user, 1, user.table)
    b = F.col(_b(0))
    aggs = [F.sum("_rows").alias("_rows")]
    for k in range(n):
        see, se, cnt = F.col(f"_see_{k}"), F.col(f"_se_{k}"), F.col(f"_k_{k}")
        if uses_user[k]:
            aggs.append(F.sum(F.when(b.isNotNull(), see - 2 * b * se + cnt * b * b)).alias(f"_sse_{k}"))
            aggs.append(F.sum(F.when(b.isNotNull(), cnt).otherwise(F.lit(0))).alias(f"_k_{k}"))
        else:
            aggs.append(F.sum(see).alias(f"_sse_{k}"))
            aggs.append(F.sum(cnt).alias(f"_k_{k}"))
    return _rmse_from_sums(scored.agg(*aggs), n)


def _rmse_from_sums(sums: DataFrame, n: int) -> DataFrame:
    """``rmse_j``, ``n_scored_j``, ``n_missing_j`` from ``_sse_j``, ``_k_j`` and ``_rows``."""
    cols = []
    for j in range(n):
        k = F.coalesce(F.col(f"_k_{j}"), F.lit(0)).cast("bigint")
        cols += [
            F.when(k > 0, F.sqrt(F.greatest(F.col(f"_sse_{j}"), F.lit(0.0)) / k)).alias(f"rmse_{j}"),
            k.alias(f"n_scored_{j}"),
            (F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint") - k).alias(f"n_missing_{j}"),
        ]
    return sums.select(*cols)


def effect_rows(model: AdditiveModel, j: int = 0) -> DataFrame:
    """All effect groups as rows: effect, key (as text), n, value."""
    parts = [
        e.table.select(
            F.lit(e.name).alias("effect"),
            F.col(e.key).cast("string").alias("key"),
            F.col("n").cast("bigint").alias("n"),
            F.col(_b(j)).alias("value"),
        )
        for e in model.effects
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def group_counts(train: DataFrame) -> tuple[int, int]:
    """Number of genre groups and of release-year groups (NULL counting as one)."""
    row = train.agg(
        F.count_distinct(F.struct("genres")).alias("g"), F.count_distinct(F.struct("release_year")).alias("y")
    ).first()
    return int(row["g"]), int(row["y"])


# Per-item columns a sweep reads; rows that already carry them are not joined again.
ITEM_SUM_COLUMNS = frozenset({"n_i", "sum_i"})


def item_sums(train: DataFrame) -> DataFrame:
    """Per training item: rows and rating sum (independent of mu and shrinkage)."""
    return train.groupBy("item_id").agg(F.count("*").alias("n_i"), F.sum("rating").alias("sum_i"))


def sweep_scores(
    train: DataFrame,
    validation: DataFrame,
    lambdas: Sequence[float],
    mu: float,
    items: DataFrame | None = None,
    items_rows: int | None = None,
    group_rows: tuple[int, int] | None = None,
) -> list[dict]:
    """Validation RMSE, n_scored and n_missing per value of ``lambdas`` (see ``sweep_frame``)."""
    lambdas = [float(v) for v in lambdas]
    row = sweep_frame(train, validation, lambdas, mu, items, items_rows, group_rows).first()
    out = []
    for j in range(len(lambdas)):
        k = int(row[f"k_{j}"] or 0)
        sse = row[f"sse_{j}"]
        out.append(
            {
                "lam": lambdas[j],
                "rmse": None if k == 0 or sse is None else max(sse, 0.0) ** 0.5 / k**0.5,
                "n_scored": k,
                "n_missing": int(row["rows"] or 0) - k,
            }
        )
    return out


def sweep_frame(
    train: DataFrame,
    validation: DataFrame,
    lambdas: Sequence[float],
    mu: float,
    items: DataFrame | None = None,
    items_rows: int | None = None,
    group_rows: tuple[int, int] | None = None,
) -> DataFrame:
    """One row of validation squared-error sums of the four-effect model, for every value of ``lambdas``, in one query.

    The fit is rewritten over pre-aggregated sums, which gives the same
    effects as ``fit_additive``:

    - item effects come from per-item sums: b_i = (sum_i - n_i mu) / (n_i + lam);
    - user effects are sums of the item residuals per user; joined back to
      the rows, they give per-(genres, year) residual sums, from which the
      genre effects and then the year effects follow exactly.

    Validation rows are scored through per-user sums of e and e^2, with e the
    residual before the user effect: sum (e - b_u)^2 = sum e^2 - 2 b_u sum e
    + n b_u^2. A row without an item, user, genre or year group is unscored.

    Rows of ``train`` or ``validation`` that already carry ``n_i`` and
    ``sum_i`` (the item's training rows and rating sum) are used as they
    are, so a caller can attach them once for many sweeps. If both are also
    clustered by user, a sweep moves sums only.

    ``group_rows`` gives the number of genre and year groups of ``train``
    (counted when omitted); their effect tables are broadcast to the
    validation rows when that size fits the broadcast threshold, so the rows
    are never shuffled on these few-valued keys.
    """
    lambdas = [float(v) for v in lambdas]
    m = len(lambdas)
    spark = train.sparkSession
    if group_rows is None:
        group_rows = group_counts(train)
    n_genres, n_years = group_rows
    if items is None:
        items = item_sums(train)
    lam = [F.lit(v) for v in lambdas]
    mu_c = F.lit(float(mu))
    b_item = [(F.col("sum_i") - F.col("n_i") * mu_c) / (F.col("n_i") + lam[j]) for j in range(m)]

    row_cols = ["item_id", "user_id", "genres", "release_year", "rating"]

    def with_items(rows: DataFrame) -> DataFrame:
        if ITEM_SUM_COLUMNS <= set(rows.columns):
            return rows
        return lookup_join(rows.select(*row_cols), items, ["item_id"], "left", row_bytes=24, table_rows=items_rows)

    t = with_items(train)
    left = [F.col("rating") - mu_c - b_item[j] for j in range(m)]
    users = t.groupBy("user_id").agg(
        F.count("*").alias("n_u"), *[F.sum(left[j]).alias(f"su_{j}") for j in range(m)]
    ).select("user_id", "n_u", *[(F.col(f"su_{j}") / (F.col("n_u") + lam[j])).alias(f"bu_{j}") for j in range(m)])
    joint = (
        t.join(users.hint("shuffle_hash"), "user_id")
        .groupBy("genres", "release_year")
        .agg(F.count("*").alias("n"), *[F.sum(left[j] - F.col(f"bu_{j}")).alias(f"s_{j}") for j in range(m)])
    )
    genres = joint.groupBy("genres").agg(
        F.sum("n").alias("n_g"), *[F.sum(f"s_{j}").alias(f"sg_{j}") for j in range(m)]
    ).select("genres", *[(F.col(f"sg_{j}") / (F.col("n_g") + lam[j])).alias(f"bg_{j}") for j in range(m)])
    g = genres.withColumnRenamed("genres", "_g")
    years = (
        joint.join(g, joint["genres"].eqNullSafe(g["_g"]))
        .groupBy("release_year")
        .agg(
            F.sum("n").alias("n_y"),
            *[F.sum(F.col(f"s_{j}") - F.col("n") * F.col(f"bg_{j}")).alias(f"sy_{j}") for j in range(m)],
        )
        .select(
            F.col("release_year").alias("_y"),
            *[(F.col(f"sy_{j}") / (F.col("n_y") + lam[j])).alias(f"by_{j}") for j in range(m)],
        )
    )
    width = _KEY_BYTES["genres"] + 8 * m + 16
    g_side = F.broadcast(g) if fits_broadcast(spark, n_genres, width) else g
    y_side = F.broadcast(years) if fits_broadcast(spark, n_years, 8 * m + 24) else years
    v = with_items(validation)
    v = v.join(g_side, v["genres"].eqNullSafe(g_side["_g"]), "left").drop("_g")
    v = v.join(y_side, v["release_year"].eqNullSafe(y_side["_y"]), "left").drop("_y")
    e = [F.col("rating") - mu_c - b_item[j] - F.col(f"bg_{j}") - F.col(f"by_{j}") for j in range(m)]
    per_user = v.select("user_id", *[e[j].alias(f"e_{j}") for j in range(m)]).groupBy("user_id").agg(
        F.count("*").alias("rows"),
        *[F.count(f"e_{j}").alias(f"k_{j}") for j in range(m)],
        *[F.sum(f"e_{j}").alias(f"se_{j}") for j in range(m)],
        *[F.sum(F.col(f"e_{j}") * F.col(f"e_{j}")).alias(f"see_{j}") for j in range(m)],
    )
    scored = per_user.join(users.hint("shuffle_hash"), "user_id", "left")
    known = F.col("n_u").isNotNull()
    aggs = [F.sum("rows").alias("rows")]
    for j in range(m):
        bu = F.col(f"bu_{j}")
        sse = F.col(f"see_{j}") - 2 * bu * F.col(f"se_{j}") + F.col(f"k_{j}") * bu * bu
        aggs.append(F.sum(F.when(known, sse)).alias(f"sse_{j}"))
        aggs.append(F.sum(F.when(known, F.col(f"k_{j}")).otherwise(F.lit(0))).alias(f"k_{j}"))
    return scored.agg(*aggs)
