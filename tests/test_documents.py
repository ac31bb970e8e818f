import pytest

from lakeshore.plans import documents as D
from tests.conftest import assert_same_rows, data_root

ROOTS = ["sf0.001", "odd"]

CASES = [
    (D.decode_entity_docs, D.DECODE_ENTITY_DOCS_SQL),
    (D.fill_entity_defaults, D.FILL_ENTITY_DEFAULTS_SQL),
    (D.require_measures, D.REQUIRE_MEASURES_SQL),
    (D.pivot_measures, D.PIVOT_MEASURES_SQL),
    (D.explode_types, D.EXPLODE_TYPES_SQL),
    (D.flatten_docs, D.FLATTEN_DOCS_SQL),
    (D.latest_docs_per_url, D.LATEST_DOCS_PER_URL_SQL),
    (D.species_dimension, D.SPECIES_DIMENSION_SQL),
    (D.resolve_generation, D.RESOLVE_GENERATION_SQL),
    (D.broken_species_links, D.BROKEN_SPECIES_LINKS_SQL),
    (D.fetch_status_summary, D.FETCH_STATUS_SUMMARY_SQL),
    (D.quarantine_docs, D.QUARANTINE_DOCS_SQL),
]


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    path = data_root(root)
    assert_same_rows(job(spark, path), path, sql)
