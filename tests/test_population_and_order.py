"""Population parsing, the latest snapshot and delivery positions against the plain model."""

import pytest
from lotacao.operators import panel
from lotacao.plans.landed import LandedData


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    return LandedData(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def population_files(landed):
    return [(r.path, r.modified, bytes(r.content)) for r in landed.population_files.collect()]


def test_panel_positions(landed):
    ordered = panel.ordered_panel(landed.panel).select("ent_cod", "ent_nome", "ano", "mes", "posicao").collect()
    by_key = sorted(ordered, key=lambda r: (r.ent_cod, r.ent_nome.encode("utf-8"), r.ano, r.mes))
    assert [r.posicao for r in by_key] == list(range(1, len(by_key) + 1))
