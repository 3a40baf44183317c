import datetime as dt

import pytest

from ticksmith.functions.timeutil import steps
from ticksmith.operators.bars import bars
from tests.helpers import  numeric_points


def test_step_count():
    assert steps(10_000, 5_000) == 2
    with pytest.raises(ValueError):
        steps(10_000, 6_000)
