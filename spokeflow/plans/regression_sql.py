"""What the queries of ``regression`` return, stated in DuckDB SQL.

Errors are summed row by row here, whereas the queries derive most of them from moments.
"""

_SCORABLE = "isfinite(feature_a) AND isfinite(feature_b) AND feature_c IS NOT NULL"
_USABLE = f"SELECT * FROM training_rows WHERE {_SCORABLE} AND isfinite(target)"
_PREDICTION = (
    "(intercept + coef_a * feature_a + coef_b * feature_b + coef_c * feature_c)"
)
_MSE = f"avg(pow({_PREDICTION} - target, 2))"
_R2 = f"if(min(target) = max(target), ({_MSE} < 1e-20)::DOUBLE, 1 - {_MSE} / var_pop(target))"
_WEIGHTS = "intercept, coef_a, coef_b, coef_c"
_MODELS = """
    SELECT *, coef[1] AS coef_a, coef[2] AS coef_b, coef[3] AS coef_c,
           (len(coef) = 3 AND isfinite(intercept) AND isfinite(coef_a) AND isfinite(coef_b)
            AND isfinite(coef_c)) IS TRUE AS usable
    FROM model_runs"""
_PUBLISHED = f"""
    SELECT * FROM ({_MODELS}) WHERE published_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY env ORDER BY published_at DESC, model_id DESC) = 1"""


def _is_holdout(seed: int | str = 7) -> str:
    return f"md5({seed} || ':' || row_id) < '33333333'"


def _fit_least_squares(rows: str, group: str) -> str:
    """One least-squares model per ``group``, from the inverse of its covariance matrix."""
    return f"""
        SELECT {group}, train_rows, is_unique,
               if(is_unique, (m_aa * ay + m_ab * by_ + m_ac * cy) / det, 0) AS coef_a,
               if(is_unique, (m_ab * ay + m_bb * by_ + m_bc * cy) / det, 0) AS coef_b,
               if(is_unique, (m_ac * ay + m_bc * by_ + m_cc * cy) / det, 0) AS coef_c,
               y - coef_a * a - coef_b * b - coef_c * c AS intercept
        FROM (
            SELECT *, bb * cc - bc * bc AS m_aa, ac * bc - ab * cc AS m_ab,
                   ab * bc - ac * bb AS m_ac, aa * cc - ac * ac AS m_bb,
                   ab * ac - aa * bc AS m_bc, aa * bb - ab * ab AS m_cc,
                   aa * m_aa + ab * m_ab + ac * m_ac AS det,
                   all_vary AND det >= 1e-9 * aa * bb * cc AS is_unique
            FROM (
                SELECT {group}, count(*) AS train_rows, avg(target) AS y,
                       avg(feature_a) AS a, avg(feature_b) AS b, avg(feature_c) AS c,
                       var_pop(feature_a) AS aa, var_pop(feature_b) AS bb, var_pop(feature_c) AS cc,
                       covar_pop(feature_a, feature_b) AS ab, covar_pop(feature_a, feature_c) AS ac,
                       covar_pop(feature_b, feature_c) AS bc, covar_pop(feature_a, target) AS ay,
                       covar_pop(feature_b, target) AS by_, covar_pop(feature_c, target) AS cy,
                       min(feature_a) < max(feature_a) AND min(feature_b) < max(feature_b)
                           AND min(feature_c) < max(feature_c) AS all_vary
                FROM {rows} GROUP BY {group}
            )
        )"""


PREPARE_TRAINING_SET = (
    f"SELECT row_id, feature_a, feature_b, feature_c, target FROM ({_USABLE})"
)

TRAIN_TEST_SPLIT = (
    f"SELECT row_id, if({_is_holdout()}, 'test', 'train') AS split FROM training_rows"
)

FIT_LINEAR = f"""
    WITH usable AS (SELECT *, 'all' AS scope FROM ({_USABLE}))
    SELECT {_WEIGHTS}, train_rows, {_R2} AS r2
    FROM usable JOIN ({_fit_least_squares("usable", "scope")}) USING (scope) GROUP BY ALL"""

STREAM_RETRAIN_ON_DELIVERY = FIT_LINEAR

FIT_PER_CITY = f"""
    WITH usable AS ({_USABLE})
    SELECT city_id, {_WEIGHTS}, train_rows, {_R2} AS r2
    FROM usable JOIN ({_fit_least_squares("usable", "city_id")}) USING (city_id) GROUP BY ALL"""

SCORE_PER_CITY = f"""
    WITH scoped AS (
        SELECT *, unnest(['global', 'city:' || city_id]) AS scope FROM ({_USABLE})
    ), models AS (
        SELECT * FROM ({_fit_least_squares("scoped", "scope")}) WHERE is_unique AND scope IS NOT NULL
    ), routed AS (
        SELECT *, if('city:' || city_id IN (SELECT scope FROM models),
                     'city:' || city_id, 'global') AS scope
        FROM scoring_rows
    )
    SELECT row_id, split_part(scope, ':', 1) AS model_scope,
           CASE WHEN {_SCORABLE} THEN {_PREDICTION} END AS prediction
    FROM routed JOIN models USING (scope)"""

GLOBAL_VS_CITY_MODELS = f"""
    WITH scoped AS (
        SELECT *, unnest(['global', 'city:' || city_id]) AS scope, {_is_holdout()} AS held_out
        FROM ({_USABLE}) WHERE city_id IS NOT NULL
    ), errors AS (
        SELECT city_id, scope, train_rows, count(*) AS test_rows, sqrt({_MSE}) AS rmse
        FROM scoped JOIN ({_fit_least_squares("(FROM scoped WHERE NOT held_out)", "scope")}) USING (scope)
        WHERE held_out GROUP BY ALL
    )
    SELECT city_id, own.train_rows, own.test_rows, overall.rmse AS global_rmse,
           own.rmse AS city_rmse
    FROM errors AS own JOIN errors AS overall USING (city_id)
    WHERE own.scope <> 'global' AND overall.scope = 'global'"""

ROLLING_RETRAIN_BACKTEST = f"""
    WITH observed AS (
        SELECT *, time_bucket(INTERVAL 2 HOUR, observed_at) AS period
        FROM ({_USABLE}) WHERE observed_at IS NOT NULL
    ), earlier AS (
        SELECT * FROM (SELECT DISTINCT period AS trained_at FROM observed)
        JOIN observed ON observed_at < trained_at
    )
    SELECT trained_at, train_rows, count(*) AS test_rows, {_WEIGHTS}, sqrt({_MSE}) AS rmse
    FROM observed JOIN ({_fit_least_squares("earlier", "trained_at")}) ON period = trained_at
    WHERE train_rows >= 10 GROUP BY ALL"""

TRAIN_SELECT_PUBLISH = f"""
    WITH offered AS (
        SELECT *, {_is_holdout()} AS held_out FROM (SELECT *, unnest([1, 2]) AS seed FROM ({_USABLE}))
    ), used AS (
        FROM offered WHERE NOT held_out AND NOT {_is_holdout("seed")}
    ), models AS (
        {_fit_least_squares("used", "seed")}
    ), trained AS (
        SELECT seed, {_R2} AS train_r2 FROM used JOIN models USING (seed) GROUP BY seed
    ), tested AS (
        SELECT seed, {_R2} AS holdout_r2 FROM offered JOIN models USING (seed)
        WHERE held_out GROUP BY seed
    )
    SELECT 'model' || seed AS label, {_WEIGHTS}, train_rows, train_r2, holdout_r2,
           row_number() OVER (ORDER BY holdout_r2 DESC, seed) = 1 AS published
    FROM models JOIN trained USING (seed) JOIN tested USING (seed)"""

PUBLISHED_MODELS = f"""
    SELECT env, model_count, model_id, label, version, published_at, r2, usable IS TRUE AS usable
    FROM (SELECT env, count(*) AS model_count FROM model_runs GROUP BY env)
    LEFT JOIN ({_PUBLISHED}) USING (env)"""

STREAM_SCORE_ROWS = f"""
    SELECT row_id, env, model_id, CASE WHEN {_SCORABLE} THEN {_PREDICTION} END AS prediction
    FROM scoring_rows, ({_PUBLISHED}) WHERE usable"""

BATCH_SCORE = (
    f"SELECT row_id, model_id, prediction FROM ({STREAM_SCORE_ROWS}) WHERE env = 'prod'"
)

SELECT_CHAMPION = f"""
    WITH scored AS (
        SELECT run_id, model_id, label, {_R2} AS holdout_r2
        FROM ({_MODELS}), ({_USABLE}) WHERE usable AND {_is_holdout()} GROUP BY ALL
    ), contenders AS (
        SELECT run_id, count(*) OVER run AS candidates, model_id, label, holdout_r2 FROM scored
        WINDOW run AS (PARTITION BY run_id)
        QUALIFY holdout_r2 >= max(holdout_r2) OVER run - 1e-9
    )
    FROM contenders QUALIFY model_id = min(model_id) OVER (PARTITION BY run_id)"""

REGRESSION_METRICS = f"""
    SELECT model_id, count(*) AS row_count, avg(abs({_PREDICTION} - target)) AS mae,
           sqrt({_MSE}) AS rmse, {_R2} AS r2
    FROM ({_MODELS}), ({_USABLE}) WHERE usable GROUP BY model_id"""
