import pytest

from tallyfold.operators.clustering import refine_clusters
from tests.support import create_df


@pytest.mark.parametrize("different", [1, 3, 4])
def test_each_distinct_point_gets_its_own_cluster_up_to_k(spark, different):
    values = [0.1] * 40 + [0.2 * n for n in range(1, different)]
    initial_df = create_df(
        spark,
        "x double, cluster int",
        [(x, 4 * i // len(values)) for i, x in enumerate(values)],
    )
    rows = refine_clusters(initial_df, ["x"], 4, 0.001).collect()
    assert len({row.cluster for row in rows}) == different
    assert max(row.distance for row in rows) == pytest.approx(0)
