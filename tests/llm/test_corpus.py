from contextlib import ExitStack

import pytest
from pyspark import cloudpickle

from paytally.llm.corpus import stage, step_settings

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_overlapping_steps_restore_config_after_last_exit(spark, configure):
    configure(BATCH_SETTING, "12345")
    with ExitStack() as outer_stack:
        with step_settings(spark):
            step_value = spark.conf.get(BATCH_SETTING)
            outer_stack.enter_context(step_settings(spark))
        assert spark.conf.get(BATCH_SETTING) == step_value != "12345"
    assert spark.conf.get(BATCH_SETTING) == "12345"


def test_failed_step_restores_session_config(spark, configure):
    configure(BATCH_SETTING, "12345")
    with pytest.raises(KeyError), step_settings(spark):
        raise KeyError
    assert spark.conf.get(BATCH_SETTING) == "12345"


def test_stage_function_is_picklable_during_step(spark):
    with step_settings(spark):
        assert callable(cloudpickle.loads(cloudpickle.dumps(stage)))
