"""Reusable DataFrame building blocks for ranked-list history."""

from rankmart.operators.components import component_roots
from rankmart.operators.joins import broadcast_bounded
from rankmart.operators.latest import first_by_order

__all__ = [
    "component_roots", "broadcast_bounded", "first_by_order",
    
    
]
