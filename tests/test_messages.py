"""Which topic messages decode, and to what."""

import pytest

from roadflow.sources.events import decode_messages

AT = '"timestamp": "2025-03-08 10:00:00"'


@pytest.mark.parametrize(("payload", "bad", "car", "fps"), [
    (f'{{{AT}, "car": 3, "fps": 2}}', False, 3, 2.0),
    (f'{{{AT}, "car": 3.0, "fps": 1e1}}', False, 3, 10.0),
    (f'{{{AT}, "car": "3", "fps": "NaN"}}', False, None, None),
    (f'{{{AT}, "car": true, "fps": null}}', False, None, None),
    (f'{{{AT}, "car": 99999999999, "extra": [1]}}', False, None, None),
    (f"{{{AT}, 'car': 3}}", True, None, None),
    (f'{{{AT}, "fps": NaN}}', True, None, None),
    (f'{{{AT}, "car": 3}} and more', True, None, None),
    (f'{{{AT}, "car": 3}}, {{"car": 4}}', True, None, None),
    (f'{{{AT}, "car": 3', True, None, None),
    (f'[{{{AT}, "car": 3}}]', True, None, None),
    ('{"timestamp": "2025-03-08T10:00:00", "car": 3}', True, 3, None),
    ('"text"', True, None, None), ("", True, None, None), (None, True, None, None),
])
def test_strict_json(spark, payload, bad, car, fps):
    row = decode_messages(spark.createDataFrame([(payload,)], "payload string")).first()
    assert (row.bad, row.car, row.fps) == (bad, car, fps)
