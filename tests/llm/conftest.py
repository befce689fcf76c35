from collections.abc import Callable

import pytest

from tests.llm.made_up import generate_edge_case_docs


@pytest.fixture(autouse=True)
def few_partitions(request: pytest.FixtureRequest) -> None:
    if "spark" in request.fixturenames:
        settings: Callable = request.getfixturevalue("settings")
        settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture(scope="session")
def awkward() -> list[tuple]:
    return generate_edge_case_docs()
