"""Stops of vehicles against a plain loop over their boxes."""

from collections import defaultdict

from roadflow.operators.movement import stopped_vehicles
from roadflow.sources.tables import read_table


def plain_stops(detections, frames):
    times = {(f.session_id, f.frame_no): f.ts for f in frames}
    tracks = defaultdict(list)
    for d in sorted(detections, key=lambda d: (d.frame_no, d.det_no)):
        if d.class_id in (2, 3, 5, 7) and d.track_id is not None and (d.session_id, d.frame_no) in times:
            tracks[d.session_id, d.track_id].append(((d.bbox[0] + d.bbox[2]) / 2, (d.bbox[1] + d.bbox[3]) / 2, times[d.session_id, d.frame_no], d))
    for (session, track), boxes in tracks.items():
        at = 0
        while at < len(boxes):
            x, y, start, first = boxes[at]
            end = at
            while end + 1 < len(boxes) and first.bbox[0] <= boxes[end + 1][0] <= first.bbox[2] and first.bbox[1] <= boxes[end + 1][1] <= first.bbox[3]:
                end += 1
            seconds = (boxes[end][2] - start).total_seconds()
            if seconds >= 30:
                yield first.camera_id, session, track, start, boxes[end][2], seconds, first.class_id, x, y
            at = end + 1


def test_stops(spark, sf001, odd):
    for folder in (sf001, odd):
        detections, frames = (read_table(spark, folder, t) for t in ("detections", "frames"))
        found = stopped_vehicles(detections, frames)
        expected = sorted(plain_stops(detections.collect(), frames.collect()))
        assert sorted(tuple(r) for r in found.collect()) == expected and expected
    assert stopped_vehicles(detections.limit(0), frames).count() == 0
