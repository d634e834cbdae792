"""Synthetic test dataset in which nearly every row is an edge case. The corrupt records are synthetic too."""

from __future__ import annotations

import json
import random

from tests.builders import (
    CALIBRATION,
    at,
    jpeg,
    label,
    png,
    prediction,
    raw_tables,
    report,
    run_files,
    jpeg_segment,
    training_log,
)

INVALID_NUMBERS = (
    "1.5f",
    "12,40",
    "nan",
    "inf",
    "0x10",
    "1e999",
    "1e",
    "+",
    ".",
    "1..2",
    "١",
    "1d",
    "--1",
    "Infinity",
)


def _build_raw_tables() -> dict[str, list[tuple]]:
    labels = {
        "plain.txt": label()
        + label("Van", (0, 0, 1000, 400))
        + label()
        + label("Truck", location=(0, 0, -1000)),
        "spaces.txt": "\n \t"
        + label("Cyclist").replace(" ", " \t\v").replace("\n", "\f\r\n")
        + label().replace("\n", "\r")
        + label()[:-1],
        "mark.txt": "\ufeff"
        + label()
        + label("Pedestrian")
        + label("car")
        + label().replace(" ", "\u00a0", 1),
        "spelling.txt": label(
            box=("+1e2", ".5", "300.", "1.5E+2"), location=("-0", "0", "1e1")
        ),
        "shapes.txt": "".join(
            label(box=box)
            for box in [
                (5, 5, 5, 9),
                (9, 9, 5, 5),
                (-50, -9, 4, 3),
                (990, 390, 1400, 900),
            ]
        ),
        "many.txt": "".join(
            label(box=(i, 0, i + 15.625, 20), location=(0, 0, 95 - 10 * i))
            for i in range(12)
        ),
        "a.b_1 (2).txt": label()
        + "Car 1 2 3\n"
        + label("DontCare", ("x", "x", "x", "x")),
        "empty.txt": "",
        "twin.txt": label(),
        "half.txt": label(),
        "gone.txt": label(),
        "vans.txt": label("Van"),
        "no_image.txt": label(),
        **{
            f"bad{i}.txt": label() + "\n" + label(location=(1, token, "x"))
            for i, token in enumerate(INVALID_NUMBERS)
        },
        **{f"camera{i}.txt": label() for i in range(9)},
    }
    p2_values = "700 0 500 45 0 710 200 0 0 0 1 0"
    calib_texts = [
        "",
        f" P2: {p2_values}",
        f"P2:{p2_values}",
        f"P2: {p2_values} 1\nP2: {p2_values}",
        f"a\r\nb\rP2:\t{p2_values}\r\n",
    ]
    calib_texts += [
        f"P2: 0{p2_values[3:]}",
        f"\n\nP2: 7x{p2_values[3:]}",
        f"xP2: 1\nP2:x {p2_values}",
        f"P2: -{p2_values}",
    ]
    calibration = dict.fromkeys(labels, CALIBRATION) | {
        f"camera{i}.txt": text for i, text in enumerate(calib_texts)
    }
    images = {name[:-4] + ".png": png() for name in labels if name != "no_image.txt"}
    images |= {
        "twin.jpg": jpeg(
            640,
            480,
            before=jpeg_segment(0xE1, jpeg(16, 9))
            + b"\xff\xff"
            + jpeg_segment(0xC4, bytes(60_000)),
            code=0xC2,
        ),
        "half.jpg": png(1280, 720),
        "unlabelled.png": jpeg(),
        "zero.png": b"",
        "cut.png": png()[:23],
        "cut.jpg": jpeg()[:10],
        "flat.png": png(0, 5),
        "scan.jpg": b"\xff\xd8" + jpeg_segment(0xDA, b"") + jpeg()[2:],
        "text.png": b"not a picture, but long enough for one",
        "upper.PNG": png(),
    }
    return raw_tables(
        images,
        labels | {"plain.TXT": label()},
        calibration | {"unlabelled.txt": CALIBRATION},
        {"half.jpg", "gone.png"},
    )


def _revisions() -> list[tuple]:
    revisions = [
        (1, "plain.txt", 5, label("Pedestrian")),
        (2, "plain.txt", 4, label("Truck")),
        (3, "empty.txt", 1, label()),
        (4, "many.txt", 0, None),
        (6, "shapes.txt", 7, None),
        (5, "shapes.txt", 7, label()),
        (7, "spaces.txt", 3, label(box=(1, 2, 3, "x"))),
        (8, "bad0.txt", 3, label("Cyclist")),
        (9, "unlabelled.txt", -5, label()),
        (10, "spelling.txt", 3, ""),
        (11, "mark.txt", 3, label("Pedestrian") + label("Van")),
        (12, "plain.txt.swp", 9, label()),
    ]
    return [
        (revision_id, name, at(hour), at(20 - revision_id), content)
        for revision_id, name, hour, content in revisions + revisions[:2]
    ]


def random_predictions(
    seed: int, image_ids: list[str], n: int, runs: tuple[str, ...] = ("base", "tuned")
) -> list[tuple]:
    """Generate predictions on a coarse grid with few distinct scores, so exact IoU and score ties are common."""
    rng = random.Random(seed)
    rows = []
    for pred_id in rng.sample(range(100, 100 + 10 * n), n):
        left, top, width, height = rng.choice(
            [(100, 50, 200, 100), (0, 0, 16, 20), (6, 0, 16, 20), (0, 0, 1000, 400)]
        )
        box = (
            left + width * rng.randint(-2, 2) / 8,
            top,
            width * rng.choice([0.5, 0.75, 1, 1]),
            height * rng.choice([0.7, 1]),
        )
        score = rng.choice(
            [0.0, 0.0005, 0.001, 0.25, 0.29, 0.57, 1.0, rng.random(), rng.random()]
        )
        rows.append(
            prediction(
                pred_id,
                box,
                score,
                rng.choice([0, 0, 0, 1, 3]),
                rng.choice(runs),
                rng.choice(image_ids),
                rng.random() * 50,
            )
        )
    return rows


def _build_predictions() -> list[tuple]:
    box, nan = (100, 50, 200, 100), float("nan")
    invalid = [
        (box, nan, 0),
        (box, 1.5, 0),
        (box, None, 0),
        (box, 0.5, 9),
        (box, 0.5, None),
        (None, 0.5, 0),
        (box[:3], 0.5, 0),
    ]
    invalid += [
        ((*box, 1), 0.5, 0),
        ((nan, 0, 1, 1), 0.5, 0),
        ((0, None, 1, 1), 0.5, 0),
        ((0, 0, float("inf"), 1), 0.5, 0),
        ((), 0.5, 0),
    ]
    degenerate = [
        ((100, 50, 0, 100), 0.9, 0),
        ((300, 150, -200, -100), 0.9, 0),
        ((300, 150, -200, -100), 0.9, 0),
    ]
    rows = [
        prediction(pred_id, *row, run="base", image_id="plain")
        for pred_id, row in enumerate(invalid + degenerate)
    ]
    rows += [
        prediction(50, None, None, None, "blind", "plain"),
        prediction(51, box, 0.9, 0, "lost/ünïcode", "unknown"),
        prediction(52, box, 0.9, 0, "perfect", "twin"),
    ]
    rows += random_predictions(
        1,
        [
            "plain",
            "many",
            "shapes",
            "empty",
            "bad0",
            "unlabelled",
            "camera5",
            "camera8",
        ],
        400,
    )
    return rows + rows[::7]


def _runs() -> list[tuple]:
    per_class = {
        name: [0.5, 0.25] for name in ("precision", "recall", "f1_score", "ap50", "ap")
    }
    plateau_maps = [0.1, 0.5, "nan", 0.5, *[0.4] * 10, 0.6]
    return run_files(
        {
            "base/train/deep/results.csv": training_log([0.9]),
            "base/val/old/metrics.json": report(0.99),
            "base/train/results.csv": training_log(
                plateau_maps, [100, 190, 60, "x", 130, 130, *range(1, 10)]
            ),
            "base/train/results.csv.csv": training_log(
                plateau_maps, [100, 190, 60, "x", 130, 130, *range(1, 10)]
            ),
            "base/train/args.yaml": (
                "epochs: 3\r\nepochs: '15'\r\nconf: 0.25\riou: .5\nmax_det: 002\nagnostic_nms: true\nmodel: x.pt"
            ),
            "base/val/metrics.json": report(
                0.5, class_names={"1": "Straße", "0": "Car"}, **per_class
            ),
            "tuned/results.csv": (
                " metrics/mAP50-95(B) ,epoch,epoch\n"
                "2.50E-04, 2 ,9\n0.3,2,9\n0.4,5\nm,epoch,e\n-0.1,1234567890,1\n1e999,007,1"
            ),
            "tuned/args.yaml": (
                "# a: 1\n b: 2\nc:3\nd:\ne: \"'x'\"\nf: '\n"
                "model: C:\\runs\\base\\weights\\best.pt\nfreeze: 10\niou: 0\nconf: 7"
            ),
            "tuned/metrics.txt": report(
                0.5,
                "0.7",
                class_names={"0": "Car", "1": "Car"},
                **per_class | {"ap": [None, "0.1"]},
            ),
            "deeper/args.yaml": "model: tuned/weights/last.pt\nepochs: 1e2\nmax_det: 99999999999999999999",
            "deeper/metrics.json": report(
                1, class_names={"0": None, "1": "Van"}, **per_class
            ),
            "gap/metrics.json": report(
                None, class_names={"0": "Car", "2": "Van"}, **per_class
            ),
            "short/metrics.json": report(
                0.25, class_names={"0": "Car", "1": "Van"}, **per_class | {"recall": []}
            ),
            "cut/metrics.json": report(0.9)[:-1],
            "cut/metrics.txt": report(0.9),
            "trailing/metrics.json": report(0.9) + " ]",
            "twice/metrics.json": report(0.9) + "," + report(0.8),
            "list/metrics.json": "[]",
            "typed/metrics.json": json.dumps(
                {
                    "model": 5,
                    "saved_plots_dir": "C:\\ß",
                    "metrics_global": [1],
                    "metrics_per_class": 2,
                }
            ),
            "self/args.yaml": "model: self/weights/last.pt",
            "ring1/args.yaml": "model: /x/ring2/weights/a.pt",
            "ring2/args.yaml": "model: /x/ring3/weights/a.pt",
            "ring3/args.yaml": "model: /x/ring1/weights/a.pt",
            "tail/args.yaml": "model: ring1/weights/a.pt",
            "tail2/args.yaml": "model: tail/weights/a.pt",
            "blank/results.csv": "",
            "results.csv": training_log([0.1]),
            "notes/notes.md": "",
        }
    )
