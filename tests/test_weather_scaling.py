"""Tests that parsed weather data is never broadcast, since its size grows with the input."""

import pytest

from streetflux.operators import weather as operators
from streetflux.plans import weather
from streetflux.plans.inputs import DEFAULT_RUN_DATE
from tests.support import get_executed_plan, append_input_file

JOBS = [
    weather.prune_empty_columns,
    weather.weather_enrichment,
    weather.weather_file_enrichment,
    weather.weather_output_manifest,
]


@pytest.mark.parametrize("job", JOBS)
def test_weather_is_not_broadcast_even_for_small_input(
    spark, tmp_path, monkeypatch, job
):
    append_input_file(
        tmp_path, "traffic_rows", [{"row_id": 1, "lat": "10.8", "lon": "106.7"}]
    )
    append_input_file(
        tmp_path,
        "csv_files",
        [{"file_id": 1, "kind": "traffic", "csv_text": "lat,lon\n10.8,106.7"}],
    )
    key = {
        "latitude_lookup": 10.8,
        "longitude_lookup": 106.7,
        "weather_date": DEFAULT_RUN_DATE,
    }
    append_input_file(
        tmp_path,
        "weather_replies",
        [
            {
                "reply_id": 1,
                **key,
                "status": 200,
                "body": '{"daily":{"weathercode":[3]}}',
            }
        ],
    )
    enriched_dfs = []
    original_enrich = operators.enrich

    def spy_enrich(*args):
        enriched_dfs.append(original_enrich(*args))
        return enriched_dfs[-1]

    monkeypatch.setattr(operators, "enrich", spy_enrich)
    job(spark, str(tmp_path))
    assert "Broadcast" not in get_executed_plan(*enriched_dfs)
    assert [row.weathercode for row in enriched_dfs[0].collect()] == [3]
