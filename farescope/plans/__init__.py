"""plans of farescope."""
