-- uses: processed, bill_classes=classes_without_interim
FROM processed
