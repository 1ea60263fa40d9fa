"""The analyses, as lazy DataFrame-to-DataFrame functions."""
