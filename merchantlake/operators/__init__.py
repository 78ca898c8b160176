"""Reusable DataFrame operators."""

from merchantlake.operators.latest import latest_by_key
from merchantlake.operators.ranking import keyset_page, top_n_per_group
from merchantlake.operators.sizing import sized_broadcast

__all__ = ["latest_by_key", "keyset_page", "top_n_per_group", "sized_broadcast"]
