"""sources of farescope."""
