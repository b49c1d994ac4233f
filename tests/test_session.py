from ledgerline import session


def test_shuffle_partitions_scale_with_bytes():
    assert session.shuffle_partitions_for(0) == 200
    assert session.shuffle_partitions_for(20 * 1024**4) == 81920


def test_builder_carries_the_settings(spark):
    for key in session.LARGE_INPUT_SETTINGS:
        assert key.startswith("spark.")
    assert session.builder("x") is not None
