"""functions of farescope."""
