"""Models trained on delivery data: demand forecasting, route segmentation and unit imputation."""
