"""Read access control for lake layers.

Open-source Spark has no ``GRANT``, so the storage backend enforces access. Grants are recorded in a table and
applied to layer directories as ACLs, falling back to group ownership and mode bits. If the backend
supports neither, a grant has no effect until it is mirrored in the backend's own access policy.
"""

import logging
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.plans import catalog
from vintagelake.storage.lake import AUDIT, LAYERS, Lake
from vintagelake.storage.table import Table

logger = logging.getLogger(__name__)

ANALYSTS = "analysts"


def grant_read(lake: Lake, group: str = ANALYSTS, layer: str = "gold") -> set[str]:
    """Grant a group read access to a layer's current and future tables, and restrict layers that have no grants.

    Idempotent. Returns the layers for which the storage backend enforces the grants.
    """
    if layer not in LAYERS or not re.fullmatch(r"\w[\w.@-]*", group):
        raise ValueError(f"cannot grant layer {layer!r} to group {group!r}")
    grants = list_grants(lake)
    if (group, layer) not in grants:
        grants.append((group, layer))
        _grants_table(lake).append(
            lake.spark.sql("SELECT ? AS group_name, ? AS layer", [group, layer])
        )
    readers = {
        name: [reader for reader, granted_layer in grants if granted_layer == name]
        for name in (*LAYERS, AUDIT)
    }
    enforced_layers = {
        name
        for name, groups in readers.items()
        if (lake.root / name).share_with(groups)
    }
    for name in readers.keys() - enforced_layers:
        logger.warning(
            "the storage did not take the readers %s of %s; set them in its own policy",
            readers[name],
            name,
        )
    return enforced_layers


def list_grants(lake: Lake) -> list[tuple[str, str]]:
    """Return all (group, layer) pairs recorded by :func:`grant_read`."""
    table = _grants_table(lake)
    return sorted(map(tuple, table.read().collect())) if table.exists() else []


def report_access(lake: Lake, group: str = ANALYSTS) -> DataFrame:
    """Report, for each table, whether it is ``granted`` to the group and the group's effective ``access``.

    ``access`` is none, read or write, based on the layer directory's permissions. A mismatch means the
    storage backend did not apply the grant, for example because it does not recognize the group.
    """
    granted_layers = [layer for reader, layer in list_grants(lake) if reader == group]
    access_map = F.create_map(
        *(
            F.lit(x)
            for layer in LAYERS
            for x in (layer, (lake.root / layer).access_of(group))
        )
    )
    return catalog.count_rows(lake, LAYERS).select(
        F.lit(group).alias("group_name"),
        "*",
        F.col("layer").isin(granted_layers).alias("granted"),
        access_map[F.col("layer")].alias("access"),
    )


def _grants_table(lake: Lake) -> Table:
    return lake.audit("grants", "group_name string, layer string")
