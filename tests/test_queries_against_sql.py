import re

import pytest

from tests.sql_cases import SQL_CASES
from tests.support import assert_equals_sql, get_final_plan


@pytest.mark.parametrize("query", SQL_CASES)
def test_query_matches_reference_sql(side_by_side, data_dir, query):
    def check_query(spark, query):
        result = query(spark, data_dir)
        assert_equals_sql(result, SQL_CASES[query], data_dir)
        assert not re.search(
            "Python|Pandas|CartesianProduct|NestedLoopJoin", get_final_plan(result)
        )

    side_by_side(check_query)
