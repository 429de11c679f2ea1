import os
import tempfile

import pytest

from starloom.session import local_session, ship_package


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starloom-test-")
    session = local_session(app="starloom-tests", cores=8, shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"))
    ship_package(session)
    yield session
    session.stop()
