"""Zone indexes cached under the output root, so each delivery of a layer is indexed only once."""

from tripmill.operators.zone_index import ZoneIndex
from tripmill.plans.cells import BOUNDARY_LAYERS, index_boundaries
from tripmill.plans.legs import index_leg_zones
from tripmill.sources.feeds import Feeds
from tripmill.sources.folders import fingerprint_inputs


def get_or_build_index(feeds: Feeds, layer: str, output_root: str) -> ZoneIndex:
    """Return the zone index for a layer's current files, building it on first use."""
    build_index = index_boundaries if layer in BOUNDARY_LAYERS else index_leg_zones
    index_dir = (
        f"{output_root}/zone_indexes/{layer}/{fingerprint_inputs(feeds.stamp(layer))}"
    )
    return ZoneIndex.stored(
        feeds.spark, index_dir, lambda: build_index(feeds.read(layer))
    )
