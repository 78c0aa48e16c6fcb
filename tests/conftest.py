import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from obsflow.session import build_session
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    s = build_session("local[4]", app_name="obsflow-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "4g"})
    s.sparkContext.setCheckpointDir(checkpoints)
    yield s
    s.stop()
