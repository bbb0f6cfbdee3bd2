"""Models as pure DataFrame functions: glucose, developer activity, repositories and catalog."""
