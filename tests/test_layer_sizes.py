"""Layers have far more cells than the size of their polygons suggests, so they must not be broadcast."""

import pytest
from conftest import data

from hexfire.plans import grid_jobs


@pytest.mark.parametrize(
    "job",
    [
        grid_jobs.deforestation_in_territories,
        lambda spark, folder: grid_jobs.layer_cells(spark, folder, "conservation_units"),
        grid_jobs.risk_bands,
        grid_jobs.gold_scores,
        grid_jobs.score_extract,
        grid_jobs.score_history_by_month,
        grid_jobs.score_scatter_feed,
        grid_jobs.cell_label_feed,
        grid_jobs.cell_profile,
        grid_jobs.coarse_cell_rollup,
        grid_jobs.profile_from,
        grid_jobs.polygon_cells,
        grid_jobs.hex_map_feed,
    ],
)
def test_no_layer_is_broadcast(spark, capsys, job):
    job(spark, data("sf0.001")).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_subdistrict_scores_merge_cells(spark, capsys):
    grid_jobs.scores_by_subdistrict(spark, data("sf0.001")).explain()
    assert "SortMergeJoin [h3_10_id" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        grid_jobs.gold_scores,
        grid_jobs.score_extract,
        grid_jobs.score_history_by_month,
        grid_jobs.score_scatter_feed,
        grid_jobs.scores_by_subdistrict,
        grid_jobs.cell_label_feed,
        grid_jobs.cell_profile,
        grid_jobs.coarse_cell_rollup,
        grid_jobs.hex_map_feed,
    ],
)
def test_protected_land_is_joined_by_area(spark, capsys, job):
    job(spark, data("sf0.001")).explain()
    assert "partial_bit_or" in capsys.readouterr().out
