"""streaming of farescope."""
