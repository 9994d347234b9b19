"""Every query with expected-result SQL returns what DuckDB returns on the same tables."""

import pytest

from caseflow.plans import queries
from caseflow.plans.expected import expected_sql, expected_sql_catalogue
from tests.compare import assert_same

# Query functions whose name differs from the query they answer.
FUNCTION_OF = {"star_row_counts": "written_star_row_counts"}

NAMES = sorted(expected_sql_catalogue())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_expected_sql(spark, folders, name, scale):
    run = getattr(queries, FUNCTION_OF.get(name, name))
    assert_same(run(spark, folders[scale]), folders[scale], expected_sql(name))
