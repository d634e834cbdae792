"""SQL expressions for bounding box overlap and distance."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Box:
    """SQL expressions for the edges and dimensions of a bounding box."""

    left: str
    top: str
    right: str
    bottom: str
    width: str
    height: str

    @classmethod
    def sized(cls, struct: str) -> Box:
        """Build a box from a struct in the detector format: left, top, width, height."""
        left, top, width, height = (
            f"{struct}.bbox_{field}" for field in ("left", "top", "width", "height")
        )
        return cls(
            left, top, f"({left} + {width})", f"({top} + {height})", width, height
        )

    @classmethod
    def cornered(cls, struct: str) -> Box:
        """Build a box from a struct in the label file format: left, top, right, bottom."""
        return cls.between(
            *(f"{struct}.bbox_{field}" for field in ("left", "top", "right", "bottom"))
        )

    @classmethod
    def between(cls, left: str, top: str, right: str, bottom: str) -> Box:
        return cls(
            left, top, right, bottom, f"({right} - {left})", f"({bottom} - {top})"
        )

    @property
    def area(self) -> str:
        """The box area, which is zero if the width or height is not positive."""
        return f"(greatest({self.width}, 0D) * greatest({self.height}, 0D))"


@dataclass(frozen=True)
class Overlap:
    """SQL expressions for the overlap of two boxes in continuous coordinates."""

    first: Box
    second: Box

    @property
    def intersection(self) -> str:
        a, b = self.first, self.second
        width = f"least({a.right}, {b.right}) - greatest({a.left}, {b.left})"
        height = f"least({a.bottom}, {b.bottom}) - greatest({a.top}, {b.top})"
        return f"(greatest({width}, 0D) * greatest({height}, 0D))"

    @property
    def union(self) -> str:
        return f"({self.first.area} + {self.second.area} - {self.intersection})"

    @property
    def iou(self) -> str:
        return f"coalesce(try_divide({self.intersection}, {self.union}), 0D)"

    def reaches(self, iou_pct: int) -> str:
        """Check that IoU is at least ``iou_pct`` percent. Cross-multiplying avoids rounding errors at the threshold."""
        return f"({self.intersection} > 0 AND 100 * {self.intersection} >= {int(iou_pct)} * {self.union})"


def pinhole_distance(real_height: str, focal_length: str, pixel_height: str) -> str:
    """Estimate an object's distance from its real and pixel heights using the pinhole camera model."""
    return f"try_divide({real_height} * {focal_length}, {pixel_height})"


def euclidean_length(x: str, y: str, z: str) -> str:
    return f"sqrt({x} * {x} + {y} * {y} + {z} * {z})"


def depth_band(depth: str, band_width_m: int = 10, last_band_start_m: int = 80) -> str:
    """Return the lower bound of the depth band, or -1 for an unknown depth. The last band is open-ended."""
    return f"int(if({depth} > 0, floor(least({depth}, {last_band_start_m}) / {band_width_m}) * {band_width_m}, -1))"
