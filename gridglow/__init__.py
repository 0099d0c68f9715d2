"""Live and historical maps of where geotagged posts come from, computed with Spark."""

from gridglow.functions.grid import Grid
from gridglow.functions.heat import HeatStyle
from gridglow.functions.projection import Viewport
from gridglow.functions.ticks import Cadence
from gridglow.session import build_session
from gridglow.sources.tables import Source

__all__ = ["Cadence", "Grid", "HeatStyle", "Source", "Viewport", "build_session"]
