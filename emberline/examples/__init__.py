"""Examples of custom model inference on vectors, scalar values and images."""
