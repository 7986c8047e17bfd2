"""Column expressions and presets shared by every operator."""
