"""Tests for the joins that fetch candidate texts and vectors in near-duplicate detection."""

import pytest

from starloom.llm.queries import duplicate_documents, duplicate_embeddings
from tests.plans import each_step, get_query_plan


@pytest.mark.parametrize("search", [duplicate_documents, duplicate_embeddings])
def test_candidate_lookup_uses_semi_join_instead_of_subquery(spark, sample_dir, search):
    plans = []
    with each_step(lambda df: plans.append(get_query_plan(df))):
        plans.append(get_query_plan(search(spark, str(sample_dir / "sf0.001"))))
    assert not any("Subquery" in plan for plan in plans)
    assert any("LeftSemi" in plan for plan in plans)
