from basketline.cli import main

main()
