import pytest


@pytest.fixture(scope="session")
def rows_of():
    """Rows of a frame as tuples, in a stable order."""
    return lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
