"""Column builders: window specs over blocked series and recursive smoothers."""
