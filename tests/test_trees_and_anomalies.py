import numpy as np
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import functions as F

from quarry.operators import classification, cover
from quarry.plans import cover as cover_plans
from quarry.plans import traffic as traffic_plans
from quarry.sources.tables import written


def test_train_rows_reach_the_listed_nodes(spark, odd_tables):
    nodes = {r.node_id: r for r in cover_plans.cover_tree_nodes(spark, odd_tables).collect()}
    train = cover_plans.split_points(spark, odd_tables).where("split = 'train'").select("features").collect()
    reached = dict.fromkeys(nodes, 0)
    for (features,) in train:
        at = 1
        while True:
            reached[at] += 1
            node = nodes[at]
            if node.split_feature is None:
                assert node.threshold is None and node.left_categories is None
                break
            value = features[node.split_feature]
            left = value <= node.threshold if node.left_categories is None else value in node.left_categories
            at = 2 * at + (not left)
    assert reached == {n: r.rows for n, r in nodes.items()}
    assert all(r.depth == n.bit_length() - 1 for n, r in nodes.items())


def test_best_tree_is_saved_and_judged(spark, odd_tables, scratch):
    rows = cover_plans.cover_best_tree_job(spark, odd_tables, scratch).collect()
    test = cover_plans.split_points(spark, odd_tables).where("split = 'test'")
    model = DecisionTreeClassificationModel.load(f"{scratch}/tree")
    predicted = classification.tree_predict(model, test, cover_plans.WIDTH, cover.CATEGORICAL, cover.N_CLASSES).collect()
    assert sorted(r.label for r in rows) == list(range(7))
    for r in rows:
        mine, said = [p for p in predicted if p.label == r.label], [p for p in predicted if p.prediction == r.label]
        both = sum(p.label == p.prediction for p in mine)
        assert (r.test_rows, r.predicted_rows, r.correct) == (len(mine), len(said), both)
        assert r.precision == (both / len(said) if said else None)
        assert r.recall == (both / len(mine) if mine else None)


def test_rounds_from_given_centroids(spark, odd_tables):
    rows = traffic_plans.traffic_standardized_features(spark, odd_tables).collect()
    rows.sort(key=lambda r: (r.capture_file, r.line_no))
    x = np.array([r.features for r in rows])
    centroids = np.array(list(dict.fromkeys(tuple(r.features) for r in rows))[:10])
    for _ in range(3):
        nearest = ((x[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([x[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
    distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
    nearest = distances.argmin(axis=1)
    got = sorted(traffic_plans.traffic_kmeans_given_start(spark, odd_tables, k=10, rounds=3).collect())
    assert [r.size for r in got] == np.bincount(nearest, minlength=10).tolist()
    assert np.allclose([r.centroid for r in got], centroids)
    assert np.allclose([r.cost for r in got], [distances[nearest == i, i].sum() for i in range(10)])


def test_small_files_bound_what_a_task_reads(spark):
    df = written(spark.range(0, 1000, 1, 1), "numbers", rows_per_file=100)
    assert len(df.inputFiles()) == 10 and df.count() == 1000


def test_indicators_of_text_fields(spark, odd_tables):
    plain = traffic_plans.traffic_numeric_features(spark, odd_tables)
    encoded = traffic_plans.traffic_encoded_features(spark, odd_tables)
    assert encoded.select("capture_file", "line_no", "label", F.slice("features", 1, 38)).exceptAll(plain).isEmpty()
    rows = encoded.collect()
    assert len(rows) == plain.count() and len({len(r.features) for r in rows}) == 1
    assert all(sum(r.features[38:]) == 3 for r in rows)


def test_anomalies_of_an_empty_table(spark, scratch):
    spark.createDataFrame([], "capture_file STRING, line_no BIGINT, received_at TIMESTAMP, line STRING").write.parquet(f"{scratch}/traffic_lines.parquet")
    assert traffic_plans.traffic_anomaly_job(spark, scratch).count() == 0
    assert traffic_plans.traffic_kmeans_given_start(spark, scratch).count() == 0
