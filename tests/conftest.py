import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from revlens.session import local_session
    session = local_session(app="revlens-tests", cores=8, shuffle_partitions=8)
    yield session
    session.stop()
