"""Tables that a run keeps for itself."""

import pytest

from stratus.session import Scratch


def test_scratch_removes_only_what_it_wrote(spark):
    first, second = Scratch(spark, "scratch"), Scratch(spark, "scratch")
    kept, other = first.table(spark.range(3), "kept"), second.table(spark.range(4), "gone")
    gone = first.table(spark.range(5), "gone")
    first.keep_only("kept")
    assert (kept.count(), other.count()) == (3, 4)
    with pytest.raises(Exception, match="gone"):
        gone.count()
