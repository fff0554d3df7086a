"""operators of farescope."""
