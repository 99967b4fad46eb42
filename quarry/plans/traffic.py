"""The traffic clustering job and its parts, from ``traffic_lines``
(capture_file, line_no, received_at, line)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering, drift, isolation, scaling, traffic
from quarry.plans.commits import VersionedTable
from quarry.plans.ingest import TRAFFIC_QUARANTINE_SCHEMA, ingest_capture_files, stage_by_file
from quarry.session import run_dir
from quarry.sources.tables import ROWS_OF_A_SMALL_FILE, read_table, written

ORDER = ("capture_file", "line_no")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "traffic_lines")


def traffic_line_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.line_fields(_lines(spark, tables_dir))


def traffic_numeric_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.project_numeric_features(_lines(spark, tables_dir))


def traffic_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.rejected_lines(_lines(spark, tables_dir))


def traffic_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.label_counts(traffic_numeric_features(spark, tables_dir))


def traffic_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.duplicate_records(traffic_numeric_features(spark, tables_dir))


def traffic_approx_distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_distinct_records(traffic_numeric_features(spark, tables_dir))


def traffic_approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_feature_quantiles(traffic_numeric_features(spark, tables_dir))


def traffic_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.file_quality(_lines(spark, tables_dir))


def traffic_capture_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each capture file's traffic differs from all others', feature by
    feature, to tell when scaling and clusters need refitting."""
    return drift.feature_drift(traffic_numeric_features(spark, tables_dir), "capture_file", traffic.N_FEATURES)


def traffic_feature_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaling.feature_statistics(traffic_numeric_features(spark, tables_dir), traffic.N_FEATURES)


def traffic_standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaling.standardize_features(traffic_numeric_features(spark, tables_dir), traffic.N_FEATURES)


def _standardized_once(good: DataFrame, width: int) -> DataFrame:
    """Standardised vectors of good lines, parsed once and written for the steps that read them often."""
    parsed = written(good, "features", rows_per_file=ROWS_OF_A_SMALL_FILE)
    return written(scaling.standardize_features(parsed, width), "standardized", rows_per_file=ROWS_OF_A_SMALL_FILE)


def traffic_kmeans_fit(spark: SparkSession, tables_dir: str, k: int = 100, seed: int = 42) -> DataFrame:
    parsed = written(traffic_numeric_features(spark, tables_dir).select("features"), "features", rows_per_file=ROWS_OF_A_SMALL_FILE)
    return clustering.kmeans_fit(scaling.standardize_features(parsed, traffic.N_FEATURES), k, seed=seed)


def traffic_kmeans_sweep(
    spark: SparkSession, tables_dir: str, ks=range(60, 121, 10), seed: int = 42, out: str | None = None
) -> DataFrame:
    """The clustering job: quarantine the bad capture lines (a table under
    ``out``, by default a fresh folder in the shared folder), standardise the
    good ones once, then fit and score each k."""
    out = out or run_dir(spark, "kmeans-sweep")
    classified = traffic.classify_lines(_lines(spark, tables_dir))
    VersionedTable(spark, f"{out}/quarantine", TRAFFIC_QUARANTINE_SCHEMA).write(classified.where(F.col("reason").isNotNull()))
    # Parsing again takes less than keeping every line beside its vector during the fits.
    good = classified.where(F.col("reason").isNull()).select("features")
    return clustering.kmeans_sweep(scaling.standardize_features(good, traffic.N_FEATURES), ks, seed=seed)


MODEL_SCHEMA = "means ARRAY<DOUBLE>, stds ARRAY<DOUBLE>, centroids ARRAY<ARRAY<DOUBLE>>"


def traffic_best_k_job(spark: SparkSession, tables_dir: str, ks=range(60, 121, 10), seed: int = 42, out: str | None = None) -> DataFrame:
    """Fit k-means for each k and choose the k that separates the traffic best.

    Writes the bad lines (``quarantine``) and the chosen centroids with the
    scaling statistics (``model``) under ``out``, a folder for this run alone, by
    default a fresh one. ``cluster_lines`` applies the saved model."""
    out = out or run_dir(spark, "best-k")
    classified = traffic.classify_lines(_lines(spark, tables_dir))
    written(classified.where(F.col("reason").isNotNull()).select("capture_file", "line_no", "reason", "line"), "quarantine", f"{out}/quarantine")
    good = classified.where(F.col("reason").isNull()).select("features")
    scaler = scaling.fit_scaler(good, traffic.N_FEATURES)
    data = scaler.transform(good).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = clustering.kmeans_sweep(data, ks, seed=seed).collect() if not data.isEmpty() else []
        rows = [(r.k, clustering.cluster_separation(data, r.centroids), r.centroids) for r in fits]
    finally:
        data.unpersist()
    best = max(rows, key=lambda r: (-1 if r[1] is None else r[1], -r[0]), default=None)
    if best:
        written(spark.createDataFrame([(list(scaler.means), list(scaler.stds), best[2])], MODEL_SCHEMA), "model", f"{out}/model")
    return spark.createDataFrame(
        [(k, separation, k == best[0], centroids) for k, separation, centroids in rows], "k INT, separation DOUBLE, chosen BOOLEAN, centroids ARRAY<ARRAY<DOUBLE>>"
    )


def cluster_lines(lines: DataFrame, model_path: str) -> DataFrame:
    """The good ones of raw capture lines with ``cluster`` and ``sq_distance``
    under a saved model."""
    model = lines.sparkSession.read.parquet(model_path).first()
    scaled = scaling.ScalerModel(tuple(model.means), tuple(model.stds)).transform(traffic.project_numeric_features(lines))
    return clustering.assign_clusters(scaled, model.centroids)


def traffic_isolation_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual every connection is, without choosing clusters."""
    good = traffic_numeric_features(spark, tables_dir)
    key = F.concat_ws(":", "capture_file", F.col("line_no").cast("string"))
    return isolation.isolation_scores(good, key).select("capture_file", "line_no", "label", "score")


def traffic_kmeans_given_start(spark: SparkSession, tables_dir: str, k: int = 100, rounds: int = 20) -> DataFrame:
    """Clusters after ``rounds`` rounds from the first ``k`` distinct records,
    so that the result doesn't depend on chance."""
    data = _standardized_once(traffic_numeric_features(spark, tables_dir), traffic.N_FEATURES)
    start = clustering.first_vectors(data, k, ORDER)
    costs = clustering.cluster_costs(data, clustering.kmeans_rounds(data, start, rounds))
    return spark.createDataFrame(costs.collect(), costs.schema)  # k rows


def traffic_encoded_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vectors with protocol, service and flag as indicators."""
    return traffic.encoded_features(traffic.classify_lines(_lines(spark, tables_dir)))[0]


def traffic_anomaly_job(
    spark: SparkSession, tables_dir: str, n: int = 100, k: int = 100, rounds: int = 20, out: str | None = None
) -> DataFrame:
    """Write the ``n`` records farthest from every cluster, over all fields,
    and those as far; return the table. Bad lines go to quarantine.

    A run with the same ``out`` replaces both tables; the default is a fresh
    folder in the shared folder."""
    out = out or run_dir(spark, "anomalies")
    anomalies = VersionedTable(
        spark, f"{out}/anomalies", "capture_file STRING, line_no BIGINT, label STRING, cluster INT, sq_distance DOUBLE"
    )
    classified = written(traffic.classify_lines(_lines(spark, tables_dir)), "classified-lines", rows_per_file=ROWS_OF_A_SMALL_FILE)
    VersionedTable(spark, f"{out}/quarantine", TRAFFIC_QUARANTINE_SCHEMA).write(classified.where(F.col("reason").isNotNull()))
    data = _standardized_once(*traffic.encoded_features(classified))
    centroids = clustering.kmeans_rounds(data, clustering.first_vectors(data, k, ORDER), rounds)
    if centroids:
        found = clustering.farthest_rows(written(clustering.assign_clusters(data, centroids).drop("features"), "distances"), n)
        anomalies.write(found.select("capture_file", "line_no", "label", "cluster", "sq_distance"))
    else:
        anomalies.write(spark.createDataFrame([], anomalies.table.schema))
    return anomalies.read()


def traffic_ingest(spark: SparkSession, tables_dir: str, stop_after: int | None = None) -> DataFrame:
    """Land every capture file of the table, file by file, into a fresh
    ingest folder; returns the typed feature table.

    The lines are first staged once, partitioned by capture file, so each
    file's load reads only that file's rows."""
    root = run_dir(spark, "traffic-ingest")
    lines = stage_by_file(spark, _lines(spark, tables_dir), "capture_file", f"{root}/staging")
    files = [r[0] for r in lines.select("capture_file").distinct().collect()]
    job = ingest_capture_files(spark, files, lambda name: lines.where(F.col("capture_file") == name), root, stop_after)
    return job.features.read()


# DuckDB SQL stating what the traffic queries return, over the table
# traffic_lines. Tests compare the queries with it.
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TRAFFIC_FIELDS_CTE = r"""
fields_raw AS (
  SELECT capture_file, line_no, received_at, line,
         regexp_replace(line, '\r$', '') AS body
  FROM traffic_lines
),
fields AS (
  SELECT capture_file, line_no, received_at, line,
         CASE WHEN regexp_replace(body, ',+$', '') = '' AND body <> '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(body, ',+$', ''), ',') END AS fields
  FROM fields_raw
),
classified AS (
  SELECT *,
         CASE WHEN len(fields) <> 42 THEN 'width'
              WHEN NOT list_bool_and(list_transform(list_concat(fields[1:1], fields[5:41]),
                        lambda x: regexp_full_match(trim(x, ' '), '""" + _NUMBER + r"""'))) THEN 'number'
         END AS reason
  FROM fields
),
good AS (
  SELECT capture_file, line_no, fields[42] AS label,
         list_transform(list_concat(fields[1:1], fields[5:41]), lambda x: CAST(trim(x, ' ') AS DOUBLE)) AS features
  FROM classified WHERE reason IS NULL
)"""

TRAFFIC_LINE_FIELDS_SQL = "WITH" + _TRAFFIC_FIELDS_CTE + """
SELECT capture_file, line_no, CAST(len(fields) AS INTEGER) AS n_fields, fields FROM fields"""

TRAFFIC_NUMERIC_FEATURES_SQL = "WITH" + _TRAFFIC_FIELDS_CTE + """
SELECT capture_file, line_no, label, features FROM good"""

TRAFFIC_REJECTED_LINES_SQL = "WITH" + _TRAFFIC_FIELDS_CTE + """
SELECT capture_file, line_no, reason, line FROM classified WHERE reason IS NOT NULL"""

TRAFFIC_LABEL_COUNTS_SQL = "WITH" + _TRAFFIC_FIELDS_CTE + """
SELECT label, count(*) AS rows FROM good GROUP BY label"""

TRAFFIC_DUPLICATE_RECORDS_SQL = "WITH" + _TRAFFIC_FIELDS_CTE + """
SELECT label, features, count(*) AS copies FROM good GROUP BY label, features HAVING count(*) >= 2"""

TRAFFIC_FILE_QUALITY_SQL = "WITH" + _TRAFFIC_FIELDS_CTE + """
SELECT capture_file, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS good,
       count(*) FILTER (WHERE reason = 'width') AS width,
       count(*) FILTER (WHERE reason = 'number') AS number,
       min(received_at) AS first_received
FROM classified GROUP BY capture_file"""

_TRAFFIC_STATS_CTE = """,
stats AS (
  SELECT CAST(i - 1 AS INTEGER) AS feature_idx, avg(features[i]) AS mean, stddev_samp(features[i]) AS std
  FROM good CROSS JOIN range(1, 39) AS r(i) GROUP BY i
)"""

TRAFFIC_FEATURE_STATISTICS_SQL = "WITH" + _TRAFFIC_FIELDS_CTE + _TRAFFIC_STATS_CTE + """
SELECT feature_idx, mean, std FROM stats"""

TRAFFIC_STANDARDIZED_FEATURES_SQL = "WITH" + _TRAFFIC_FIELDS_CTE + _TRAFFIC_STATS_CTE + """,
model AS (
  SELECT list(mean ORDER BY feature_idx) AS means, list(std ORDER BY feature_idx) AS stds FROM stats
)
SELECT capture_file, line_no, label,
       list_transform(features, lambda x, i: CASE WHEN stds[i] > 0 THEN (x - means[i]) / stds[i] ELSE 0.0 END)
         AS features
FROM good CROSS JOIN model"""

TRAFFIC_CAPTURE_DRIFT_SQL = "WITH" + _TRAFFIC_FIELDS_CTE + """,
points AS (
  SELECT capture_file, i - 1 AS feature_idx, features[i] AS value FROM good CROSS JOIN range(1, 39) AS r(i)
),
files AS (SELECT capture_file, count(*) AS rows, (SELECT count(*) FROM good) AS all_rows FROM good GROUP BY capture_file),
counts AS (
  SELECT f.capture_file, f.rows, f.all_rows, p.feature_idx, p.value,
         count(*) AS n, count(*) FILTER (WHERE p.capture_file = f.capture_file) AS own
  FROM files f CROSS JOIN points p GROUP BY ALL
),
running AS (
  SELECT *, sum(n) OVER w AS n_to, sum(own) OVER w AS own_to
  FROM counts WINDOW w AS (PARTITION BY capture_file, feature_idx ORDER BY value)
)
SELECT capture_file, CAST(feature_idx AS INTEGER) AS feature_idx, rows,
       max(CASE WHEN all_rows > rows THEN abs(own_to / rows - (n_to - own_to) / (all_rows - rows)) END) AS drift
FROM running GROUP BY capture_file, feature_idx, rows"""
