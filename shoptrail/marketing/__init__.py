"""Conversion and attribution analytics for marketing channels and campaigns."""
